WITH r AS (
  SELECT DISTINCT device_id, ts, e, n, h FROM gnss_positions
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY e NULLS LAST, n NULLS LAST, h NULLS LAST) = 1
), fst AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts) = 1
), lb AS (
  SELECT r.device_id, r.ts, r.e, r.n, r.h, x.ts AS lookback_ts, r.e - x.e AS d_e, r.n - x.n AS d_n, r.h - x.h AS d_h
  FROM r ASOF LEFT JOIN r x ON r.device_id = x.device_id AND (r.ts - INTERVAL 24 HOUR) >= x.ts
), days AS (
  SELECT device_id, CAST(ts AS DATE) AS day, e, n, h FROM gnss_positions
), means AS (
  SELECT device_id, day,
    CASE WHEN count(e) > 28 THEN CAST(list_sum(list_transform(list_slice(list_sort(list(e) FILTER (WHERE e IS NOT NULL)), 15, count(e) - 14),
                                         lambda v: CAST(v AS DECIMAL(38, 12)))) AS DOUBLE) / (count(e) - 28) END AS daily_e,
    CASE WHEN count(n) > 28 THEN CAST(list_sum(list_transform(list_slice(list_sort(list(n) FILTER (WHERE n IS NOT NULL)), 15, count(n) - 14),
                                         lambda v: CAST(v AS DECIMAL(38, 12)))) AS DOUBLE) / (count(n) - 28) END AS daily_n,
    CASE WHEN count(h) > 28 THEN CAST(list_sum(list_transform(list_slice(list_sort(list(h) FILTER (WHERE h IS NOT NULL)), 15, count(h) - 14),
                                         lambda v: CAST(v AS DECIMAL(38, 12)))) AS DOUBLE) / (count(h) - 28) END AS daily_h
  FROM days GROUP BY 1, 2
), prev AS (
  SELECT device_id, day, lag(day) OVER (PARTITION BY device_id ORDER BY day) AS daily_day
  FROM (SELECT DISTINCT device_id, day FROM days)
), summary AS (
  SELECT lb.device_id, lb.ts, lb.e, lb.n, lb.h, lb.lookback_ts,
         (CAST(trunc(degrees(atan2(lb.d_e, lb.d_n))) AS INTEGER) + 360) % 360 AS azimuth,
         round(1000 * sqrt(lb.d_e * lb.d_e + lb.d_n * lb.d_n + lb.d_h * lb.d_h), 3) AS disp3d,
         round(1000 * sqrt(lb.d_e * lb.d_e + lb.d_n * lb.d_n), 3) AS disp2d,
         round(1000 * sqrt(pow(lb.e - fst.e, 2) + pow(lb.n - fst.n, 2) + pow(lb.h - fst.h, 2)), 3) AS total,
         m.daily_e, m.daily_n, m.daily_h
  FROM lb
  JOIN fst ON fst.device_id = lb.device_id
  LEFT JOIN prev p ON p.device_id = lb.device_id AND p.day = CAST(lb.ts AS DATE)
  LEFT JOIN means m ON m.device_id = lb.device_id AND m.day = p.daily_day
), runs AS (
  SELECT TIMESTAMP '2025-03-01 00:03:20' + to_minutes(CAST(10 * k AS BIGINT)) AS run_time FROM range(4320) t(k)
), sensors AS (
  SELECT site_id, station_id, sensor_id, device_id FROM sensor_config
  WHERE enabled = 'Y' AND sensor_type = 'GPSForecast3db'
  QUALIFY row_number() OVER (PARTITION BY site_id, station_id, sensor_id
    ORDER BY device_id NULLS LAST, kind NULLS LAST, sensor_type NULLS LAST, observation_num NULLS LAST) = 1
), grid AS (
  SELECT d.device_id, runs.run_time FROM (SELECT DISTINCT device_id FROM r) d CROSS JOIN runs
), carried AS (
  SELECT g.device_id, make_timestamp(epoch_us(g.run_time) - epoch_us(g.run_time) % 600000000) + INTERVAL 10 MINUTE AS slot,
         s.ts AS source_ts,
         CASE WHEN s.lookback_ts IS NULL THEN ''
              WHEN s.e IS NULL OR s.n IS NULL OR s.h IS NULL OR s.azimuth IS NULL OR s.disp3d IS NULL OR s.disp2d IS NULL OR s.total IS NULL OR s.daily_e IS NULL OR s.daily_n IS NULL OR s.daily_h IS NULL THEN NULL
              ELSE concat_ws(' ', regexp_replace(printf('%.3f', s.e), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.n), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.h), '0{1,2}$', ''), CAST(s.azimuth AS VARCHAR), regexp_replace(printf('%.3f', s.disp3d), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.disp2d), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.total), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.daily_e), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.daily_n), '0{1,2}$', ''), regexp_replace(printf('%.3f', s.daily_h), '0{1,2}$', '')) END AS value
  FROM grid g ASOF JOIN summary s ON g.device_id = s.device_id AND g.run_time >= s.ts
)
SELECT se.site_id, se.station_id, se.sensor_id, sl.slot, c.value, c.source_ts
FROM sensors se
CROSS JOIN (SELECT make_timestamp(epoch_us(run_time) - epoch_us(run_time) % 600000000) + INTERVAL 10 MINUTE AS slot FROM runs) sl
LEFT JOIN carried c ON c.device_id = se.device_id AND c.slot = sl.slot
