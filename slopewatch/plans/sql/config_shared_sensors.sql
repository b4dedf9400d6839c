SELECT site_id, station_id, sensor_id,
       list_sort(list(DISTINCT source) FILTER (WHERE source IS NOT NULL)) AS sources,
       list_sort(list(DISTINCT device_id) FILTER (WHERE device_id IS NOT NULL)) AS devices,
       count(*) AS rows
FROM sensor_config
GROUP BY 1, 2, 3
HAVING count(DISTINCT (coalesce(source, '<null>'), coalesce(device_id, '<null>'), source IS NULL, device_id IS NULL)) > 1
