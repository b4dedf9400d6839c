SELECT sensor_id, site_id, station_id, sensor_type, kind, slot, slot_text, fetched_at,
       observation_num, sensor_status, value, remark, cgi_data
FROM results WHERE sensor_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id
  ORDER BY slot DESC NULLS LAST, fetched_at DESC NULLS LAST, site_id ASC NULLS LAST, station_id ASC NULLS LAST) = 1
