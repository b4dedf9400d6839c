WITH f AS (
  SELECT * FROM gnss_positions
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts, e NULLS LAST, n NULLS LAST, h NULLS LAST) = 1
), l AS (
  SELECT * FROM gnss_positions
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, e NULLS LAST, n NULLS LAST, h NULLS LAST) = 1
)
SELECT f.device_id, f.ts AS first_ts, l.ts AS last_ts,
       round(1000 * sqrt(pow(l.e - f.e, 2) + pow(l.n - f.n, 2) + pow(l.h - f.h, 2)), 3) AS total
FROM f JOIN l ON f.device_id = l.device_id
