SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS rows,
  CASE WHEN count(e) > 28 THEN list_avg(list_slice(list_sort(list(e) FILTER (WHERE e IS NOT NULL)), 15, count(e) - 14)) END AS mean_e,
  CASE WHEN count(n) > 28 THEN list_avg(list_slice(list_sort(list(n) FILTER (WHERE n IS NOT NULL)), 15, count(n) - 14)) END AS mean_n,
  CASE WHEN count(h) > 28 THEN list_avg(list_slice(list_sort(list(h) FILTER (WHERE h IS NOT NULL)), 15, count(h) - 14)) END AS mean_h
FROM gnss_positions
GROUP BY 1, 2
