WITH s AS (
  SELECT DISTINCT site_id, station_id, sensor_id, slot FROM results
  WHERE slot IS NOT NULL AND minute(slot) % 10 = 0 AND slot = date_trunc('minute', slot)
), b AS (
  SELECT site_id, station_id, sensor_id, min(slot) AS lo, max(slot) AS hi FROM s GROUP BY 1, 2, 3
), g AS (
  SELECT site_id, station_id, sensor_id, unnest(generate_series(lo, hi, INTERVAL 10 MINUTE)) AS missing_slot FROM b
)
SELECT g.* FROM g
WHERE NOT EXISTS (
  SELECT 1 FROM s WHERE s.site_id IS NOT DISTINCT FROM g.site_id AND s.station_id IS NOT DISTINCT FROM g.station_id
    AND s.sensor_id IS NOT DISTINCT FROM g.sensor_id AND s.slot = g.missing_slot)
