SELECT device_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM gnss_positions
GROUP BY device_id
