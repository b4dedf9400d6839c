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
