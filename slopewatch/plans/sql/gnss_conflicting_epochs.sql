WITH k AS (
  SELECT device_id, ts, count(*) AS copies FROM gnss_positions GROUP BY 1, 2 HAVING count(*) > 1
), t AS (
  SELECT DISTINCT g.device_id, g.ts, g.e, g.n, g.h
  FROM gnss_positions g JOIN k ON g.device_id = k.device_id AND g.ts = k.ts
), v AS (
  SELECT device_id, ts, count(*) AS variants FROM t GROUP BY 1, 2
), s AS (
  SELECT a.device_id, a.ts, max(sqrt(pow(a.e - b.e, 2) + pow(a.n - b.n, 2) + pow(a.h - b.h, 2))) AS d
  FROM t a JOIN t b ON a.device_id = b.device_id AND a.ts = b.ts
  WHERE a.e IS NOT NULL AND a.n IS NOT NULL AND a.h IS NOT NULL
    AND b.e IS NOT NULL AND b.n IS NOT NULL AND b.h IS NOT NULL
  GROUP BY 1, 2
)
SELECT k.device_id, k.ts, k.copies, v.variants, coalesce(round(1000 * s.d, 3), 0.0) AS spread_mm
FROM k JOIN v ON v.device_id = k.device_id AND v.ts = k.ts
LEFT JOIN s ON s.device_id = k.device_id AND s.ts = k.ts
