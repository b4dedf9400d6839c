SELECT site_id, station_id, sensor_id, slot, fetched_at, fields, expected,
       coalesce(fields IS NOT NULL AND NOT list_bool_or(list_transform(fields, lambda x: x IS NULL))
                AND len(fields) = expected, false) AS valid
FROM (
  SELECT site_id, station_id, sensor_id, slot, fetched_at,
         CASE WHEN value IS NULL OR value = '' THEN NULL
              ELSE list_transform(string_split(value, ' '),
                     lambda x: CASE WHEN regexp_matches(x, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') THEN TRY_CAST(x AS DOUBLE) END) END AS fields,
         CASE WHEN regexp_matches(observation_num, '^[+-]?\d+$') THEN TRY_CAST(observation_num AS INTEGER) END AS expected
  FROM results
)
