WITH p AS (
  SELECT DISTINCT device_id, ts, e, n, h FROM gnss_positions
), r AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY e NULLS LAST, n NULLS LAST, h NULLS LAST) = 1
), m AS (
  SELECT r.device_id, r.ts, lb.ts AS lookback_ts, r.e - lb.e AS d_e, r.n - lb.n AS d_n, r.h - lb.h AS d_h
  FROM r ASOF LEFT JOIN r lb ON r.device_id = lb.device_id AND (r.ts - INTERVAL 24 HOUR) >= lb.ts
), runs AS (
  SELECT TIMESTAMP '2025-03-01 00:03:20' + to_minutes(CAST(10 * k AS BIGINT)) AS run_time FROM range(4320) t(k)
), grid AS (
  SELECT d.device_id, runs.run_time FROM (SELECT DISTINCT device_id FROM r) d CROSS JOIN runs
), c AS (
  SELECT g.device_id, g.run_time, m.ts, m.lookback_ts, m.d_e, m.d_n, m.d_h
  FROM grid g ASOF JOIN m ON g.device_id = m.device_id AND g.run_time >= m.ts
)
SELECT device_id,
       make_timestamp(epoch_us(run_time) - epoch_us(run_time) % 600000000) + INTERVAL 10 MINUTE AS slot,
       ts AS source_ts, lookback_ts, d_e, d_n, d_h,
       round(1000 * sqrt(d_e * d_e + d_n * d_n + d_h * d_h), 3) AS disp3d,
       (CAST(trunc(degrees(atan2(d_e, d_n))) AS INTEGER) + 360) % 360 AS azimuth
FROM c
