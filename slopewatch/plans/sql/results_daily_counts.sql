WITH s AS (
  SELECT site_id, station_id, sensor_id, slot, count(*) AS n,
         count(*) FILTER (WHERE value IS NULL OR value = '') AS n_empty
  FROM results WHERE slot IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT site_id, station_id, sensor_id, CAST(slot AS DATE) AS day,
       sum(n) AS rows, count(*) AS slots, sum(n_empty) AS empty,
       sum(CASE WHEN minute(slot) % 10 <> 0 OR slot <> date_trunc('minute', slot) THEN n ELSE 0 END) AS off_grid,
       count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM s GROUP BY 1, 2, 3, 4
