WITH c AS (
  SELECT * FROM telemetry_current WHERE title = '地下水位'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
)
SELECT device_id, channel, ts, CAST(reading - bp AS DECIMAL(18, 5)) AS level,
       CAST(reading - bp - r AS DECIMAL(18, 5)) AS relative
FROM c
