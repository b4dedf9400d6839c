WITH l AS (
  SELECT * FROM results WHERE sensor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id
    ORDER BY slot DESC NULLS LAST, fetched_at DESC NULLS LAST, site_id ASC NULLS LAST, station_id ASC NULLS LAST) = 1
)
SELECT CAST(dense_rank() OVER (ORDER BY site_id NULLS FIRST) - 1 AS INTEGER) AS site_pos,
       CAST(dense_rank() OVER (PARTITION BY site_id ORDER BY station_id NULLS FIRST) - 1 AS INTEGER) AS station_pos,
       CAST(row_number() OVER (PARTITION BY site_id, station_id ORDER BY sensor_id) - 1 AS INTEGER) AS sensor_pos,
       site_id, station_id, sensor_id, sensor_type, observation_num,
       '0' AS sensor_status, '2025-03-31 00:03:20' AS time, value,
       'Green' AS monitoring_light, '0' AS factors_num
FROM l
