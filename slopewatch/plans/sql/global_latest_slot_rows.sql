SELECT site_id, station_id, sensor_id, sensor_type, slot, fetched_at, value
FROM results
WHERE slot = (SELECT max(slot) FROM results)
  AND sensor_type IN ('GPSForecast3db', 'BiTiltMeter', 'ExtensoMeter')
