WITH p AS (
  SELECT DISTINCT device_id, ts, ch1, ch3 FROM telemetry_history
), r AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST, ch3 NULLS LAST) = 1
)
SELECT p.device_id, p.ts, p.ch1, p.ch3, r.ts AS prev_ts, r.ch1 AS prev_ch1, r.ch3 AS prev_ch3,
       CAST(p.ch1 - r.ch1 AS DECIMAL(12, 3)) AS d1, CAST(p.ch3 - r.ch3 AS DECIMAL(14, 5)) AS d3
FROM p ASOF LEFT JOIN r ON p.device_id = r.device_id AND (p.ts - INTERVAL 24 HOUR) >= r.ts
