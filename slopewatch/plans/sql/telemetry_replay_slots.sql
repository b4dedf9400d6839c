WITH p AS (
  SELECT DISTINCT device_id, ts, ch1, ch3 FROM telemetry_history
), r AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST, ch3 NULLS LAST) = 1
), m AS (
  SELECT c.device_id, c.ts, c.ch1, c.ch3, b.ts AS prev_ts,
         CAST(c.ch1 - b.ch1 AS DECIMAL(12, 3)) AS d1, CAST(c.ch3 - b.ch3 AS DECIMAL(14, 5)) AS d3
  FROM r c ASOF LEFT JOIN r b ON c.device_id = b.device_id AND (c.ts - INTERVAL 24 HOUR) >= b.ts
), runs AS (
  SELECT TIMESTAMP '2025-03-01 00:03:20' + to_minutes(CAST(10 * k AS BIGINT)) AS run_time FROM range(4320) t(k)
), grid AS (
  SELECT d.device_id, runs.run_time FROM (SELECT DISTINCT device_id FROM r) d CROSS JOIN runs
)
SELECT g.device_id,
       make_timestamp(epoch_us(g.run_time) - epoch_us(g.run_time) % 600000000) + INTERVAL 10 MINUTE AS slot,
       m.ts AS source_ts, m.ch1, m.ch3, m.prev_ts, m.d1, m.d3
FROM grid g ASOF JOIN m ON g.device_id = m.device_id AND g.run_time >= m.ts
