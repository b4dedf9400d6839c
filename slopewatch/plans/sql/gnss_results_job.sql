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
), summary AS (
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
  
), sensors AS (
  SELECT site_id, station_id, sensor_id, device_id, sensor_type, kind, observation_num FROM sensor_config
  WHERE enabled = 'Y' AND sensor_type = 'GPSForecast3db'
  QUALIFY row_number() OVER (PARTITION BY site_id, station_id, sensor_id
    ORDER BY device_id NULLS LAST, kind NULLS LAST, sensor_type NULLS LAST, observation_num NULLS LAST) = 1
), batch AS (
  SELECT s.site_id, s.station_id, s.sensor_id, s.sensor_type, s.kind,
         TIMESTAMP '2025-03-31 00:10:00' AS slot, '2025-03-31 00:10:00' AS slot_text, '2025-03-31T00:03:20' AS fetched_at,
         s.observation_num, '0' AS sensor_status,
         CASE WHEN g.device_id IS NULL THEN NULL
              WHEN g.lookback_ts IS NULL THEN ''
              WHEN g.e IS NULL OR g.n IS NULL OR g.h IS NULL OR g.azimuth IS NULL OR g.disp3d IS NULL OR g.disp2d IS NULL OR g.total IS NULL OR g.daily_e IS NULL OR g.daily_n IS NULL OR g.daily_h IS NULL THEN NULL
              ELSE concat_ws(' ', regexp_replace(printf('%.3f', g.e), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.n), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.h), '0{1,2}$', ''), CAST(g.azimuth AS VARCHAR), regexp_replace(printf('%.3f', g.disp3d), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.disp2d), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.total), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.daily_e), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.daily_n), '0{1,2}$', ''), regexp_replace(printf('%.3f', g.daily_h), '0{1,2}$', '')) END AS value,
         '[Geostar]設備編號：' || s.device_id || ' 來源時間：' ||
           CASE WHEN epoch_us(g.ts) % 1000000 = 0 THEN strftime(g.ts, '%Y-%m-%d %H:%M:%S')
                ELSE strftime(g.ts, '%Y-%m-%d %H:%M:%S.%f') END AS remark,
         '' AS cgi_data, g.ts AS source_ts
  FROM sensors s LEFT JOIN summary g ON g.device_id = s.device_id
), stored AS (
  SELECT * FROM results WHERE slot = TIMESTAMP '2025-03-31 00:10:00'
  QUALIFY row_number() OVER (PARTITION BY site_id, station_id, sensor_id
    ORDER BY fetched_at NULLS FIRST, value NULLS FIRST, remark NULLS FIRST) = 1
)
SELECT b.site_id, b.station_id, b.sensor_id,
       CASE WHEN st.slot IS NULL THEN b.sensor_type ELSE st.sensor_type END AS sensor_type,
       CASE WHEN st.slot IS NULL THEN b.kind ELSE st.kind END AS kind,
       b.slot,
       CASE WHEN st.slot IS NULL THEN b.slot_text ELSE st.slot_text END AS slot_text,
       b.fetched_at,
       CASE WHEN st.slot IS NULL THEN b.observation_num ELSE st.observation_num END AS observation_num,
       CASE WHEN st.slot IS NULL THEN b.sensor_status ELSE st.sensor_status END AS sensor_status,
       b.value, b.remark,
       CASE WHEN st.slot IS NULL THEN b.cgi_data ELSE st.cgi_data END AS cgi_data,
       b.source_ts
FROM batch b LEFT JOIN stored st
  ON st.site_id IS NOT DISTINCT FROM b.site_id AND st.station_id IS NOT DISTINCT FROM b.station_id
 AND st.sensor_id IS NOT DISTINCT FROM b.sensor_id
