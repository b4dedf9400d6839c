WITH r AS (
  SELECT DISTINCT device_id, ts, e, n, h FROM gnss_positions
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY e NULLS LAST, n NULLS LAST, h NULLS LAST) = 1
), nw AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) = 1
), fst AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts) = 1
), lb AS (
  SELECT nw.device_id, x.ts AS lookback_ts, nw.e - x.e AS d_e, nw.n - x.n AS d_n, nw.h - x.h AS d_h
  FROM nw ASOF LEFT JOIN r x ON nw.device_id = x.device_id AND (nw.ts - INTERVAL 24 HOUR) >= x.ts
), days AS (
  SELECT device_id, CAST(ts AS DATE) AS day, e, n, h FROM gnss_positions
), dd AS (
  SELECT nw.device_id, max(d.day) AS daily_day
  FROM nw JOIN days d ON d.device_id = nw.device_id AND d.day < CAST(nw.ts AS DATE)
  GROUP BY 1
), means AS (
  SELECT device_id, day,
    CASE WHEN count(e) > 28 THEN list_avg(list_slice(list_sort(list(e) FILTER (WHERE e IS NOT NULL)), 15, count(e) - 14)) END AS daily_e,
    CASE WHEN count(n) > 28 THEN list_avg(list_slice(list_sort(list(n) FILTER (WHERE n IS NOT NULL)), 15, count(n) - 14)) END AS daily_n,
    CASE WHEN count(h) > 28 THEN list_avg(list_slice(list_sort(list(h) FILTER (WHERE h IS NOT NULL)), 15, count(h) - 14)) END AS daily_h
  FROM days GROUP BY 1, 2
)
SELECT nw.device_id, nw.ts, nw.e, nw.n, nw.h, lb.lookback_ts, lb.d_e, lb.d_n, lb.d_h,
       (CAST(trunc(degrees(atan2(lb.d_e, lb.d_n))) AS INTEGER) + 360) % 360 AS azimuth,
       round(1000 * sqrt(lb.d_e * lb.d_e + lb.d_n * lb.d_n + lb.d_h * lb.d_h), 3) AS disp3d,
       round(1000 * sqrt(lb.d_e * lb.d_e + lb.d_n * lb.d_n), 3) AS disp2d,
       round(1000 * sqrt(pow(nw.e - fst.e, 2) + pow(nw.n - fst.n, 2) + pow(nw.h - fst.h, 2)), 3) AS total,
       dd.daily_day, m.daily_e, m.daily_n, m.daily_h
FROM nw
JOIN lb ON lb.device_id = nw.device_id
JOIN fst ON fst.device_id = nw.device_id
LEFT JOIN dd ON dd.device_id = nw.device_id
LEFT JOIN means m ON m.device_id = nw.device_id AND m.day = dd.daily_day
