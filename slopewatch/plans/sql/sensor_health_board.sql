WITH l AS (
  SELECT * FROM results WHERE sensor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id
    ORDER BY slot DESC NULLS LAST, fetched_at DESC NULLS LAST, site_id ASC NULLS LAST, station_id ASC NULLS LAST) = 1
), p AS (
  SELECT l.*,
         regexp_matches(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$')
           AND regexp_matches(regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 3),
                              '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
           AND TRY_CAST(regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 3) AS TIMESTAMP) IS NOT NULL AS ok
  FROM l
)
SELECT sensor_id, site_id, station_id, slot, value,
       CASE WHEN ok THEN regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 1) END AS feed,
       CASE WHEN ok THEN regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 2) END AS device_id,
       CASE WHEN ok THEN TRY_CAST(regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 3) AS TIMESTAMP) END AS source_ts,
       CASE WHEN ok THEN CAST(floor(date_diff('microsecond',
              TRY_CAST(regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 3) AS TIMESTAMP),
              TIMESTAMP '2025-03-31 00:03:20') / 60000000.0) AS BIGINT) END AS age_minutes,
       (value IS NULL OR value = '') AS empty
FROM p
