SELECT site_id, station_id, sensor_id, slot, sensor_type, kind, slot_text, fetched_at,
       observation_num, sensor_status, value, remark, cgi_data,
       count(*) OVER (PARTITION BY site_id, station_id, sensor_id, slot) - 1 AS skipped
FROM results
QUALIFY row_number() OVER (PARTITION BY site_id, station_id, sensor_id, slot
  ORDER BY fetched_at NULLS FIRST, value NULLS FIRST, remark NULLS FIRST) = 1
