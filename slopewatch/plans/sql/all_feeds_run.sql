WITH g AS (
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
), l AS (
  WITH f AS (
    SELECT file_name, fetched_at, regexp_replace(body, '^' || chr(65279), '') AS b FROM logger_files
  ), s AS (
    SELECT file_name, fetched_at, string_split(b, chr(10)) AS pieces,
           len(string_split(b, chr(10))) - CASE WHEN b = '' OR ends_with(b, chr(10)) THEN 1 ELSE 0 END AS n
    FROM f
  ), l AS (
    SELECT file_name, fetched_at, pieces, unnest(range(greatest(18, n - 4319), n + 1)) AS line_no FROM s
  ), r AS (
    SELECT l.file_name, l.fetched_at, CAST(l.line_no AS INTEGER) AS line_no, m.device_id,
           regexp_replace(pieces[line_no], '\r$', '') AS raw
    FROM l JOIN logger_manifest m ON m.file_name = l.file_name
  ), t AS (
    SELECT *, string_split(raw, ',') AS fields,
           CASE WHEN regexp_matches(string_split(raw, ',')[1], '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$')
                THEN regexp_extract(string_split(raw, ',')[1], '^(\d{4})/(\d{1,2})/(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y', 'mo', 'd', 'h', 'mi', 's'])
                WHEN regexp_matches(string_split(raw, ',')[1], '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$')
                THEN regexp_extract(string_split(raw, ',')[1], '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y', 'mo', 'd', 'h', 'mi', 's'])
           END AS p
    FROM r WHERE raw <> ''
  ), typed AS (
    SELECT file_name, fetched_at, line_no, device_id, raw,
           CASE WHEN p IS NOT NULL AND CAST(p.h AS INTEGER) < 24 AND CAST(p.mi AS INTEGER) < 60 AND CAST(p.s AS INTEGER) < 60
                THEN TRY_CAST(printf('%s-%02d-%02d %02d:%02d:%02d', p.y, CAST(p.mo AS INTEGER), CAST(p.d AS INTEGER),
                                     CAST(p.h AS INTEGER), CAST(p.mi AS INTEGER), CAST(p.s AS INTEGER)) AS TIMESTAMP) END AS ts,
           TRY_CAST(fields[3] AS DECIMAL(18, 5)) AS ch1, TRY_CAST(fields[4] AS DECIMAL(18, 5)) AS ch2,
           TRY_CAST(fields[5] AS DECIMAL(18, 5)) AS ch3, TRY_CAST(fields[6] AS DECIMAL(18, 5)) AS ch4
    FROM t
  ), w AS (
    SELECT *, CASE WHEN ts IS NOT NULL THEN min(line_no) OVER (PARTITION BY file_name, fetched_at, device_id, ts) END AS winner_line_no
    FROM typed
  ), good AS (
    SELECT file_name, fetched_at, line_no, device_id, ts, ch1, ch2, ch3, ch4
    FROM w WHERE ts IS NOT NULL AND line_no = winner_line_no
  ), landing AS (
    SELECT device_id, file_name, fetched_at, max(ts) AS landing_max FROM good GROUP BY 1, 2, 3
  ), marks AS (
    SELECT landing.device_id, file_name, fetched_at,
           greatest(s.stored_max, max(landing_max) OVER (PARTITION BY landing.device_id ORDER BY fetched_at, file_name
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
    FROM landing LEFT JOIN (SELECT device_id, max(ts) AS stored_max FROM logger_readings GROUP BY 1) s
      ON s.device_id = landing.device_id
  ), acc AS (
    SELECT g.device_id, g.ts, g.ch1, g.ch2, g.ch3, g.ch4, g.file_name, strftime(g.fetched_at, '%Y-%m-%dT%H:%M:%S') AS fetched_at
    FROM good g JOIN marks k ON k.device_id = g.device_id AND k.file_name = g.file_name AND k.fetched_at = g.fetched_at
    WHERE k.mark IS NULL OR g.ts > k.mark
  ), allr AS (
    SELECT device_id, ts, ch1, ch2, ch3, ch4, file_name, fetched_at FROM logger_readings
    UNION ALL
    SELECT device_id, ts, ch1, ch2, ch3, ch4, file_name, fetched_at FROM acc
  ), rr AS (
    SELECT * FROM allr
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY fetched_at, file_name) = 1
  ), nw AS (
    SELECT * FROM rr QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) = 1
  ), j AS (
    SELECT nw.device_id, nw.ts, nw.ch1 AS x, nw.ch3 AS y,
           CASE WHEN p.ts IS NULL THEN nw.ch1 ELSE p.ch1 END AS pe,
           CASE WHEN p.ts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE p.ch1 END AS px,
           CASE WHEN p.ts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE p.ch3 END AS py
    FROM nw LEFT JOIN rr p ON p.device_id = nw.device_id AND p.ts = nw.ts - INTERVAL 24 HOUR
  ), sensors AS (
    SELECT site_id, station_id, sensor_id, device_id, sensor_type, kind, observation_num FROM sensor_config
    WHERE kind IN ('TM', 'EM')
  ), batch AS (
    SELECT s.site_id, s.station_id, s.sensor_id, s.sensor_type, s.kind,
           TIMESTAMP '2025-03-31 00:10:00' AS slot, '2025-03-31 00:10:00' AS slot_text, '2025-03-31T00:03:20' AS fetched_at,
           s.observation_num, '0' AS sensor_status,
           CASE WHEN s.kind = 'EM' THEN
                  CASE WHEN j.x IS NULL OR j.pe IS NULL THEN NULL
                       ELSE concat_ws(' ', CAST(j.x AS VARCHAR), CAST(j.pe AS VARCHAR), CAST(CAST(j.x - j.pe AS DECIMAL(18, 5)) AS VARCHAR)) END
                ELSE
                  CASE WHEN j.x IS NULL OR j.y IS NULL OR j.px IS NULL OR j.py IS NULL THEN NULL
                       ELSE concat_ws(' ', CAST(j.x AS VARCHAR), CAST(j.y AS VARCHAR), CAST(j.px AS VARCHAR), CAST(j.py AS VARCHAR),
                                      CAST(CAST(j.x - j.px AS DECIMAL(18, 5)) AS VARCHAR), CAST(CAST(j.y - j.py AS DECIMAL(18, 5)) AS VARCHAR)) END
           END AS value,
           '[FTP]設備編號：' || s.device_id || ' 來源時間：' ||
             CASE WHEN epoch_us(j.ts) % 1000000 = 0 THEN strftime(j.ts, '%Y-%m-%d %H:%M:%S')
                  ELSE strftime(j.ts, '%Y-%m-%d %H:%M:%S.%f') END AS remark,
           '' AS cgi_data, j.ts AS source_ts
    FROM sensors s JOIN j ON j.device_id = s.device_id
    QUALIFY row_number() OVER (PARTITION BY s.site_id, s.station_id, s.sensor_id
      ORDER BY s.device_id NULLS LAST, s.kind NULLS LAST, s.sensor_type NULLS LAST, s.observation_num NULLS LAST) = 1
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
), t AS (
  WITH h1 AS (
    SELECT device_id, ts, ch1 AS hv FROM telemetry_history
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST) = 1
  ), h3 AS (
    SELECT device_id, ts, ch3 AS hv FROM telemetry_history
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch3 NULLS LAST) = 1
  ), ce AS (
    SELECT * FROM telemetry_current WHERE title = '伸縮計'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
  ), em AS (
    SELECT ce.device_id, ce.ts AS source_ts, ce.reading AS v,
           CASE WHEN h1.ts IS NULL THEN ce.reading ELSE CAST(h1.hv AS DECIMAL(18, 5)) END AS p
    FROM ce ASOF LEFT JOIN h1 ON ce.device_id = h1.device_id AND (ce.ts - INTERVAL 24 HOUR) >= h1.ts
  ), cx AS (
    SELECT * FROM telemetry_current WHERE title = '傾斜X'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
  ), cy AS (
    SELECT * FROM telemetry_current WHERE title = '傾斜Y'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
  ), jx AS (
    SELECT cx.device_id, cx.ts, cx.reading, h1.ts AS hts, h1.hv
    FROM cx ASOF LEFT JOIN h1 ON cx.device_id = h1.device_id AND (cx.ts - INTERVAL 24 HOUR) >= h1.ts
  ), jy AS (
    SELECT cy.device_id, cy.ts, cy.reading, h3.ts AS hts, h3.hv
    FROM cy ASOF LEFT JOIN h3 ON cy.device_id = h3.device_id AND (cy.ts - INTERVAL 24 HOUR) >= h3.ts
  ), tm AS (
    SELECT coalesce(jx.device_id, jy.device_id) AS device_id, least(jx.ts, jy.ts) AS source_ts,
           CASE WHEN jx.device_id IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jx.reading * 3600 AS DECIMAL(18, 5)) END AS x,
           CASE WHEN jy.device_id IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jy.reading * 3600 AS DECIMAL(18, 5)) END AS y,
           CASE WHEN jx.device_id IS NULL OR jx.hts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jx.hv * 3600 AS DECIMAL(18, 5)) END AS px,
           CASE WHEN jy.device_id IS NULL OR jy.hts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jy.hv * 3600 AS DECIMAL(18, 5)) END AS py
    FROM jx FULL OUTER JOIN jy ON jx.device_id = jy.device_id
  ), cg AS (
    SELECT * FROM telemetry_current WHERE title = '地下水位'
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
  ), measures AS (
    SELECT device_id, 'EM' AS kind, source_ts,
           CASE WHEN v IS NULL OR p IS NULL THEN NULL
                ELSE concat_ws(' ', CAST(v AS VARCHAR), CAST(p AS VARCHAR), CAST(CAST(v - p AS DECIMAL(18, 5)) AS VARCHAR)) END AS value
    FROM em
    UNION ALL
    SELECT device_id, 'TM', source_ts,
           CASE WHEN x IS NULL OR y IS NULL OR px IS NULL OR py IS NULL THEN NULL
                ELSE concat_ws(' ', CAST(x AS VARCHAR), CAST(y AS VARCHAR), CAST(px AS VARCHAR), CAST(py AS VARCHAR),
                               CAST(CAST(x - px AS DECIMAL(18, 5)) AS VARCHAR), CAST(CAST(y - py AS DECIMAL(18, 5)) AS VARCHAR)) END
    FROM tm
    UNION ALL
    SELECT device_id, 'GW', ts,
           CASE WHEN reading IS NULL OR bp IS NULL OR r IS NULL THEN NULL
                ELSE concat_ws(' ', CAST(CAST(reading - bp AS DECIMAL(18, 5)) AS VARCHAR),
                               CAST(CAST(reading - bp - r AS DECIMAL(18, 5)) AS VARCHAR)) END
    FROM cg
  ), sensors AS (
    SELECT site_id, station_id, sensor_id, device_id, sensor_type, kind, observation_num FROM sensor_config
    WHERE source = 'procal'
  ), batch AS (
    SELECT s.site_id, s.station_id, s.sensor_id, s.sensor_type, s.kind,
           TIMESTAMP '2025-03-31 00:10:00' AS slot, '2025-03-31 00:10:00' AS slot_text, '2025-03-31T00:03:20' AS fetched_at,
           s.observation_num, '0' AS sensor_status, m.value,
           '[procal]設備編號：' || s.device_id || ' 來源時間：' ||
             CASE WHEN epoch_us(m.source_ts) % 1000000 = 0 THEN strftime(m.source_ts, '%Y-%m-%d %H:%M:%S')
                  ELSE strftime(m.source_ts, '%Y-%m-%d %H:%M:%S.%f') END AS remark,
           '' AS cgi_data, m.source_ts
    FROM sensors s JOIN measures m ON m.device_id = s.device_id AND m.kind = s.kind
    QUALIFY row_number() OVER (PARTITION BY s.site_id, s.station_id, s.sensor_id
      ORDER BY s.device_id NULLS LAST, s.kind NULLS LAST, s.sensor_type NULLS LAST, s.observation_num NULLS LAST) = 1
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
), feeds AS (
  SELECT *, 0 AS feed_order FROM g
  UNION ALL SELECT *, 1 FROM l
  UNION ALL SELECT *, 2 FROM t
), merged AS (
  SELECT site_id, station_id, sensor_id, slot,
         arg_min({'sensor_type': sensor_type, 'kind': kind, 'slot_text': slot_text, 'observation_num': observation_num,
                   'sensor_status': sensor_status, 'cgi_data': cgi_data}, feed_order) AS a,
         arg_max({'value': value, 'fetched_at': fetched_at, 'remark': remark}, feed_order) AS u
  FROM feeds GROUP BY site_id, station_id, sensor_id, slot
)
SELECT site_id, station_id, sensor_id, a.sensor_type AS sensor_type, a.kind AS kind, slot, a.slot_text AS slot_text,
       u.fetched_at AS fetched_at, a.observation_num AS observation_num, a.sensor_status AS sensor_status,
       u.value AS value, u.remark AS remark, a.cgi_data AS cgi_data
FROM merged
