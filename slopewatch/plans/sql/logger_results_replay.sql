WITH r AS (
  SELECT * FROM logger_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY fetched_at, file_name) = 1
), m AS (
  SELECT c.device_id, c.ts, c.ch1, c.ch3, p.ch1 AS p1, p.ch3 AS p3, p.ts IS NOT NULL AS matched
  FROM r c LEFT JOIN r p ON p.device_id = c.device_id AND p.ts = c.ts - INTERVAL 24 HOUR
), runs AS (
  SELECT TIMESTAMP '2025-03-01 00:03:20' + to_minutes(CAST(10 * k AS BIGINT)) AS run_time FROM range(4320) t(k)
), grid AS (
  SELECT d.device_id, runs.run_time FROM (SELECT DISTINCT device_id FROM r) d CROSS JOIN runs
), carried AS (
  SELECT g.device_id, make_timestamp(epoch_us(g.run_time) - epoch_us(g.run_time) % 600000000) + INTERVAL 10 MINUTE AS slot,
         m.ts, m.ch1, m.ch3, m.p1, m.p3, m.matched
  FROM grid g ASOF JOIN m ON g.device_id = m.device_id AND g.run_time >= m.ts
), sensors AS (
  SELECT site_id, station_id, sensor_id, device_id, sensor_type, kind, observation_num FROM sensor_config
  WHERE kind IN ('TM', 'EM')
), v AS (
  SELECT s.site_id, s.station_id, s.sensor_id, c.slot, s.kind, c.ts,
         c.ch1 AS x, c.ch3 AS y,
         CASE WHEN c.matched THEN c.p1 ELSE c.ch1 END AS pe,
         CASE WHEN c.matched THEN c.p1 ELSE CAST(0 AS DECIMAL(18, 5)) END AS px,
         CASE WHEN c.matched THEN c.p3 ELSE CAST(0 AS DECIMAL(18, 5)) END AS py
  FROM sensors s JOIN carried c ON c.device_id = s.device_id
  QUALIFY row_number() OVER (PARTITION BY s.site_id, s.station_id, s.sensor_id, c.slot
    ORDER BY s.device_id NULLS LAST, s.kind NULLS LAST, s.sensor_type NULLS LAST, s.observation_num NULLS LAST) = 1
)
SELECT site_id, station_id, sensor_id, slot,
       CASE WHEN kind = 'EM' THEN
              CASE WHEN x IS NULL OR pe IS NULL THEN NULL
                   ELSE concat_ws(' ', CAST(x AS VARCHAR), CAST(pe AS VARCHAR), CAST(CAST(x - pe AS DECIMAL(18, 5)) AS VARCHAR)) END
            ELSE
              CASE WHEN x IS NULL OR y IS NULL OR px IS NULL OR py IS NULL THEN NULL
                   ELSE concat_ws(' ', CAST(x AS VARCHAR), CAST(y AS VARCHAR), CAST(px AS VARCHAR), CAST(py AS VARCHAR),
                                  CAST(CAST(x - px AS DECIMAL(18, 5)) AS VARCHAR), CAST(CAST(y - py AS DECIMAL(18, 5)) AS VARCHAR)) END
       END AS value,
       ts AS source_ts
FROM v
