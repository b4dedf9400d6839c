WITH n AS (
  SELECT 'Geostar' AS source, device_id, max(ts) AS newest_ts FROM gnss_positions GROUP BY 2
  UNION ALL SELECT 'FTP', device_id, max(ts) FROM logger_readings GROUP BY 2
  UNION ALL SELECT 'procal', device_id, max(ts) FROM telemetry_current GROUP BY 2
), c AS (SELECT DISTINCT * FROM sensor_config)
SELECT c.site_id, c.station_id, c.sensor_id, c.device_id, c.source, c.enabled, c.sensor_type, c.kind,
       n.device_id IS NOT NULL AS has_data, n.newest_ts,
       coalesce(CASE c.source WHEN 'Geostar' THEN c.enabled = 'Y' AND c.sensor_type = 'GPSForecast3db'
                              WHEN 'FTP' THEN c.kind IN ('TM', 'EM')
                              WHEN 'procal' THEN true ELSE false END, false) AS selected
FROM c LEFT JOIN n ON n.source = c.source AND n.device_id = c.device_id
