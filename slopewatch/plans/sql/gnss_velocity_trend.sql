WITH d AS (
  SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS rows,
    CASE WHEN count(e) > 28 THEN list_avg(list_slice(list_sort(list(e) FILTER (WHERE e IS NOT NULL)), 15, count(e) - 14)) END AS mean_e,
    CASE WHEN count(n) > 28 THEN list_avg(list_slice(list_sort(list(n) FILTER (WHERE n IS NOT NULL)), 15, count(n) - 14)) END AS mean_n,
    CASE WHEN count(h) > 28 THEN list_avg(list_slice(list_sort(list(h) FILTER (WHERE h IS NOT NULL)), 15, count(h) - 14)) END AS mean_h
  FROM gnss_positions
  GROUP BY 1, 2
), c AS (
  SELECT device_id, day, CAST(day - DATE '2025-01-01' AS DOUBLE) AS x,
         mean_e - min(mean_e) OVER w AS e, mean_n - min(mean_n) OVER w AS n, mean_h - min(mean_h) OVER w AS h
  FROM d WHERE mean_e IS NOT NULL AND mean_n IS NOT NULL AND mean_h IS NOT NULL
  WINDOW w AS (PARTITION BY device_id)
)
SELECT device_id, count(*) AS days, min(day) AS first_day, max(day) AS last_day,
       regr_slope(e, x) * 1000 AS v_e, regr_slope(n, x) * 1000 AS v_n, regr_slope(h, x) * 1000 AS v_h
FROM c GROUP BY device_id HAVING count(*) > 1
