WITH r AS (
  SELECT * FROM logger_readings
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY fetched_at, file_name) = 1
)
SELECT c.device_id, c.ts, c.ch1, c.ch3, p.ch1 AS prev_ch1, p.ch3 AS prev_ch3,
       CAST(c.ch1 - p.ch1 AS DECIMAL(18, 5)) AS d1, CAST(c.ch3 - p.ch3 AS DECIMAL(18, 5)) AS d3
FROM r c LEFT JOIN r p ON p.device_id = c.device_id AND p.ts = c.ts - INTERVAL 24 HOUR
