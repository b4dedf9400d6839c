WITH r AS (
  SELECT * FROM logger_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY fetched_at, file_name) = 1
), nw AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) = 1
)
SELECT nw.device_id, nw.ts, nw.ch1 AS v,
       CASE WHEN p.ts IS NULL THEN nw.ch1 ELSE p.ch1 END AS p,
       CAST(nw.ch1 - CASE WHEN p.ts IS NULL THEN nw.ch1 ELSE p.ch1 END AS DECIMAL(18, 5)) AS change,
       p.ts IS NOT NULL AS matched
FROM nw LEFT JOIN r p ON p.device_id = nw.device_id AND p.ts = nw.ts - INTERVAL 24 HOUR
