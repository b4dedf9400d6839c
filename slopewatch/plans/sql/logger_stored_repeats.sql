WITH k AS (
  SELECT device_id, ts, count(*) AS copies, min(fetched_at) AS first_fetched
  FROM logger_readings GROUP BY 1, 2 HAVING count(*) > 1
), v AS (
  SELECT device_id, ts, count(*) AS variants
  FROM (SELECT DISTINCT device_id, ts, ch1, ch2, ch3, ch4 FROM logger_readings) GROUP BY 1, 2
)
SELECT k.device_id, k.ts, k.copies, v.variants, k.first_fetched
FROM k JOIN v ON v.device_id = k.device_id AND v.ts = k.ts
