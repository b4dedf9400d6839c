WITH d AS (
  SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS n FROM gnss_positions GROUP BY 1, 2
)
SELECT device_id, day,
       lag(day) OVER w AS previous_day,
       lag(n) OVER w AS previous_rows,
       CAST(date_diff('day', lag(day) OVER w, day) AS INTEGER) AS gap_days
FROM d
WINDOW w AS (PARTITION BY device_id ORDER BY day)
