WITH cx AS (
  SELECT * FROM telemetry_current WHERE title = '傾斜X'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
), cy AS (
  SELECT * FROM telemetry_current WHERE title = '傾斜Y'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
), h1 AS (
  SELECT device_id, ts, ch1 AS hv FROM telemetry_history
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST) = 1
), h3 AS (
  SELECT device_id, ts, ch3 AS hv FROM telemetry_history
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch3 NULLS LAST) = 1
), jx AS (
  SELECT cx.device_id, cx.ts, cx.reading, h1.ts AS hts, h1.hv
  FROM cx ASOF LEFT JOIN h1 ON cx.device_id = h1.device_id AND (cx.ts - INTERVAL 24 HOUR) >= h1.ts
), jy AS (
  SELECT cy.device_id, cy.ts, cy.reading, h3.ts AS hts, h3.hv
  FROM cy ASOF LEFT JOIN h3 ON cy.device_id = h3.device_id AND (cy.ts - INTERVAL 24 HOUR) >= h3.ts
), v AS (
  SELECT coalesce(jx.device_id, jy.device_id) AS device_id,
         least(jx.ts, jy.ts) AS source_ts,
         CASE WHEN jx.device_id IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jx.reading * 3600 AS DECIMAL(18, 5)) END AS x,
         CASE WHEN jy.device_id IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jy.reading * 3600 AS DECIMAL(18, 5)) END AS y,
         CASE WHEN jx.device_id IS NULL OR jx.hts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jx.hv * 3600 AS DECIMAL(18, 5)) END AS px,
         CASE WHEN jy.device_id IS NULL OR jy.hts IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST(jy.hv * 3600 AS DECIMAL(18, 5)) END AS py,
         jx.device_id IS NOT NULL AS has_x,
         jy.device_id IS NOT NULL AS has_y
  FROM jx FULL OUTER JOIN jy ON jx.device_id = jy.device_id
)
SELECT device_id, source_ts, x, y, px, py,
       CAST(x - px AS DECIMAL(18, 5)) AS dx, CAST(y - py AS DECIMAL(18, 5)) AS dy, has_x, has_y
FROM v
