WITH p AS (
  SELECT DISTINCT device_id, ts, e, n, h FROM gnss_positions
), r AS (
  SELECT * FROM p
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY e NULLS LAST, n NULLS LAST, h NULLS LAST) = 1
), m AS (
  SELECT p.device_id, p.ts, p.e, p.n, p.h, r.ts AS lookback_ts,
         p.e - r.e AS d_e, p.n - r.n AS d_n, p.h - r.h AS d_h
  FROM p ASOF LEFT JOIN r ON p.device_id = r.device_id AND (p.ts - INTERVAL 24 HOUR) >= r.ts
)
SELECT device_id, ts, e, n, h, lookback_ts, d_e, d_n, d_h,
       round(1000 * sqrt(d_e * d_e + d_n * d_n + d_h * d_h), 3) AS disp3d,
       round(1000 * sqrt(d_e * d_e + d_n * d_n), 3) AS disp2d,
       (CAST(trunc(degrees(atan2(d_e, d_n))) AS INTEGER) + 360) % 360 AS azimuth
FROM m
