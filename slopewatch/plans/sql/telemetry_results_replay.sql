WITH chosen AS (
  SELECT * FROM telemetry_current WHERE title IN ('傾斜X', '傾斜Y', '伸縮計', '地下水位')
  QUALIFY row_number() OVER (PARTITION BY device_id, title ORDER BY ts NULLS LAST, channel) = 1
), lower_half AS (
  SELECT DISTINCT device_id, ts, ch1, ch2, ch3, ch4 FROM telemetry_history
), readings AS (
  SELECT l.*, u.ch5, u.ch6, u.ch7, u.ch8, u.ch9, u.ch10
  FROM lower_half l LEFT JOIN (SELECT DISTINCT * FROM telemetry_history_upper) u USING (device_id, ts)
), measured AS (
  SELECT r.device_id, r.ts, c.title, c.bp, c.r, CAST([r.ch1, r.ch2, r.ch3, r.ch4, r.ch5, r.ch6, r.ch7, r.ch8, r.ch9, r.ch10][c.channel] AS DECIMAL(18, 5)) AS reading,
         p.ts AS back_ts,
         CASE WHEN c.title = '傾斜Y' THEN CAST(p.ch3 AS DECIMAL(18, 5)) ELSE CAST(p.ch1 AS DECIMAL(18, 5)) END AS back
  FROM readings r
  JOIN chosen c ON c.device_id = r.device_id
  ASOF LEFT JOIN lower_half p ON p.device_id = r.device_id AND (r.ts - INTERVAL 24 HOUR) >= p.ts
), tilt AS (
  SELECT device_id, ts,
         CASE WHEN count(*) FILTER (WHERE title = '傾斜X') = 0 THEN 0 ELSE max(reading) FILTER (WHERE title = '傾斜X') * 3600 END AS x,
         CASE WHEN count(*) FILTER (WHERE title = '傾斜Y') = 0 THEN 0 ELSE max(reading) FILTER (WHERE title = '傾斜Y') * 3600 END AS y,
         CASE WHEN count(back_ts) FILTER (WHERE title = '傾斜X') = 0 THEN 0 ELSE max(back) FILTER (WHERE title = '傾斜X') * 3600 END AS px,
         CASE WHEN count(back_ts) FILTER (WHERE title = '傾斜Y') = 0 THEN 0 ELSE max(back) FILTER (WHERE title = '傾斜Y') * 3600 END AS py
  FROM measured WHERE title IN ('傾斜X', '傾斜Y') GROUP BY 1, 2
), fields AS (
  SELECT device_id, ts, 'EM' AS kind, [reading, CASE WHEN back_ts IS NULL THEN reading ELSE back END,
         reading - CASE WHEN back_ts IS NULL THEN reading ELSE back END]::DECIMAL(18, 5)[] AS f
  FROM measured WHERE title = '伸縮計'
  UNION ALL
  SELECT device_id, ts, 'TM', [x, y, px, py, x - px, y - py]::DECIMAL(18, 5)[] FROM tilt
  UNION ALL
  SELECT device_id, ts, 'GW', [reading - bp, reading - bp - r]::DECIMAL(18, 5)[] FROM measured WHERE title = '地下水位'
), runs AS (
  SELECT TIMESTAMP '2025-03-01 00:03:20' + to_minutes(CAST(10 * k AS BIGINT)) AS run_time FROM range(4320) t(k)
), carried AS (
  SELECT g.device_id, g.kind, g.run_time, f.ts, f.f
  FROM (SELECT DISTINCT device_id, kind, run_time FROM fields CROSS JOIN runs) g
  ASOF JOIN fields f ON f.device_id = g.device_id AND f.kind = g.kind AND g.run_time >= f.ts
)
SELECT s.site_id, s.station_id, s.sensor_id,
       make_timestamp(epoch_us(c.run_time) - epoch_us(c.run_time) % 600000000) + INTERVAL 10 MINUTE AS slot,
       CASE WHEN list_count(c.f) = len(c.f) THEN array_to_string(c.f, ' ') END AS value, c.ts AS source_ts
FROM sensor_config s JOIN carried c ON c.device_id = s.device_id AND c.kind = s.kind
WHERE s.source = 'procal'
QUALIFY row_number() OVER (PARTITION BY s.site_id, s.station_id, s.sensor_id, c.run_time
  ORDER BY s.device_id, s.kind, s.sensor_type NULLS LAST, s.observation_num NULLS LAST) = 1
