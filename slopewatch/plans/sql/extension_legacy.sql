WITH c AS (
  SELECT * FROM telemetry_current
  WHERE title = '伸縮計' AND sensor_name IS NOT NULL AND sensor_name NOT IN ('', 'False')
), h AS (
  SELECT device_id, ts, ch1 AS hv FROM telemetry_history
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST) = 1
), j AS (
  SELECT c.device_id, c.channel, c.sensor_name, c.ts, c.reading AS v, h.ts AS hts, CAST(h.hv AS DECIMAL(18, 5)) AS p
  FROM c ASOF LEFT JOIN h ON c.device_id = h.device_id AND (c.ts - INTERVAL 24 HOUR) >= h.ts
)
SELECT device_id, channel, sensor_name, ts,
       CAST(v - p AS DECIMAL(18, 5)) AS change,
       CASE WHEN hts IS NULL THEN ''
            WHEN v IS NULL OR p IS NULL THEN NULL
            ELSE concat_ws(' ', CAST(v AS VARCHAR), CAST(v AS VARCHAR), CAST(CAST(v - p AS DECIMAL(18, 5)) AS VARCHAR)) END AS value
FROM j
