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
