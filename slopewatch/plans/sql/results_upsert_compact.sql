WITH o AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY site_id, station_id, sensor_id, slot) AS versions,
         last_value(value) OVER wf AS last_value_, last_value(fetched_at) OVER wf AS last_fetched, last_value(remark) OVER wf AS last_remark
  FROM results
  WINDOW w AS (PARTITION BY site_id, station_id, sensor_id, slot ORDER BY fetched_at NULLS FIRST, value NULLS FIRST, remark NULLS FIRST),
         wf AS (PARTITION BY site_id, station_id, sensor_id, slot ORDER BY fetched_at NULLS FIRST, value NULLS FIRST, remark NULLS FIRST
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT site_id, station_id, sensor_id, slot, sensor_type, kind, slot_text, last_fetched AS fetched_at,
       observation_num, sensor_status, last_value_ AS value, last_remark AS remark, cgi_data, versions
FROM o WHERE rn = 1
