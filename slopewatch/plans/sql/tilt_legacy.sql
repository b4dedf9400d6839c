WITH c AS (
  SELECT * FROM telemetry_current WHERE sensor_name IS NOT NULL AND sensor_name NOT IN ('', 'False')
), cx AS (
  SELECT * FROM c WHERE title = '傾斜X'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
), cy AS (
  SELECT * FROM c WHERE title = '傾斜Y'
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts NULLS LAST, channel) = 1
), h1 AS (
  SELECT device_id, ts, ch1 AS hv FROM telemetry_history
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch1 NULLS LAST) = 1
), h3 AS (
  SELECT device_id, ts, ch3 AS hv FROM telemetry_history
  QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY ch3 NULLS LAST) = 1
), jx AS (
  SELECT cx.device_id, cx.reading, cx.bp, h1.ts AS hts, h1.hv
  FROM cx ASOF LEFT JOIN h1 ON cx.device_id = h1.device_id AND (cx.ts - INTERVAL 24 HOUR) >= h1.ts
), jy AS (
  SELECT cy.device_id, cy.sensor_name, cy.reading, cy.bp, h3.ts AS hts, h3.hv
  FROM cy ASOF LEFT JOIN h3 ON cy.device_id = h3.device_id AND (cy.ts - INTERVAL 24 HOUR) >= h3.ts
), f AS (
  SELECT jx.device_id, jy.sensor_name,
         CAST(jx.reading * 3600 AS DECIMAL(18, 5)) AS x,
         CAST(jy.reading * 3600 AS DECIMAL(18, 5)) AS y,
         CASE WHEN jx.bp IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST((jx.reading - jx.bp) * 3600 AS DECIMAL(18, 5)) END AS cx,
         CASE WHEN jy.bp IS NULL THEN CAST(0 AS DECIMAL(18, 5)) ELSE CAST((jy.reading - jy.bp) * 3600 AS DECIMAL(18, 5)) END AS cy,
         CASE WHEN jx.hts IS NOT NULL THEN CAST(CAST(jx.reading * 3600 AS DECIMAL(18, 5)) - CAST(jx.hv * 3600 AS DECIMAL(18, 5)) AS DECIMAL(18, 5)) END AS dx,
         CASE WHEN jy.hts IS NOT NULL THEN CAST(CAST(jy.reading * 3600 AS DECIMAL(18, 5)) - CAST(jy.hv * 3600 AS DECIMAL(18, 5)) AS DECIMAL(18, 5)) END AS dy
  FROM jx JOIN jy ON jx.device_id = jy.device_id
)
SELECT device_id, sensor_name, x, y, cx, cy, dx, dy,
       CASE WHEN x IS NULL OR y IS NULL OR cx IS NULL OR cy IS NULL OR dx IS NULL OR dy IS NULL THEN NULL
            ELSE concat_ws(' ', CAST(x AS VARCHAR), CAST(y AS VARCHAR), CAST(cx AS VARCHAR), CAST(cy AS VARCHAR),
                           CAST(dx AS VARCHAR), CAST(dy AS VARCHAR)) END AS value
FROM f
