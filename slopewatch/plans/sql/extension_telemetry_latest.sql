WITH c AS (
  SELECT * FROM telemetry_current WHERE title = '伸縮計'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
), h AS (
  SELECT device_id, ts, ch1 FROM telemetry_history
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST) = 1
), j AS (
  SELECT c.device_id, c.channel, c.ts, c.reading AS v, h.ts AS hts, h.ch1 AS hv
  FROM c ASOF LEFT JOIN h ON c.device_id = h.device_id AND (c.ts - INTERVAL 24 HOUR) >= h.ts
)
SELECT device_id, channel, ts, v,
       CASE WHEN hts IS NULL THEN v ELSE CAST(hv AS DECIMAL(18, 5)) END AS p,
       CAST(v - CASE WHEN hts IS NULL THEN v ELSE hv END AS DECIMAL(18, 5)) AS change,
       hts IS NOT NULL AS matched
FROM j
