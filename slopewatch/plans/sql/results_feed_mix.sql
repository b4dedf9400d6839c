SELECT slot,
       CASE WHEN regexp_matches(remark, '^\[[^\]]*\]') THEN regexp_extract(remark, '^\[([^\]]*)\]', 1) END AS feed,
       count(*) AS rows, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (WHERE value IS NULL OR value = '') AS empty
FROM results GROUP BY 1, 2
