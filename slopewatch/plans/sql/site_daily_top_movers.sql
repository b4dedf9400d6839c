WITH t AS (
  SELECT *, string_split(value, ' ') AS f FROM results
  WHERE slot IS NOT NULL AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?( -?[0-9]+(\.[0-9]+)?)*')
), m AS (
  SELECT site_id, CAST(slot AS DATE) AS day, sensor_type, station_id, sensor_id, slot,
         CASE WHEN sensor_type = 'GPSForecast3db' AND len(f) = 10 THEN CAST(f[5] AS DOUBLE)
              WHEN sensor_type = 'ExtensoMeter' AND len(f) = 3 THEN abs(CAST(f[3] AS DOUBLE))
              WHEN sensor_type = 'BiTiltMeter' AND len(f) = 6 THEN greatest(abs(CAST(f[5] AS DOUBLE)), abs(CAST(f[6] AS DOUBLE)))
         END AS movement
  FROM t
)
SELECT site_id, day, sensor_type, station_id, sensor_id, slot, movement FROM m WHERE movement IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY site_id, day, sensor_type
  ORDER BY movement DESC, slot, station_id NULLS LAST, sensor_id NULLS LAST) = 1
