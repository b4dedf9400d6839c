WITH r AS (
  SELECT * FROM logger_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY fetched_at, file_name) = 1
), nw AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC) = 1
), j AS (
  SELECT nw.device_id, nw.ts, nw.ch1 AS x, nw.ch3 AS y,
         CASE WHEN p.ts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE p.ch1 END AS px,
         CASE WHEN p.ts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE p.ch3 END AS py,
         p.ts IS NOT NULL AS matched
  FROM nw LEFT JOIN r p ON p.device_id = nw.device_id AND p.ts = nw.ts - INTERVAL 24 HOUR
)
SELECT device_id, ts, x, y, px, py, CAST(x - px AS DECIMAL(18, 5)) AS dx, CAST(y - py AS DECIMAL(18, 5)) AS dy, matched
FROM j
