WITH p AS (
  SELECT site_id, station_id, sensor_id, slot, fetched_at,
         regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 1) AS feed,
         regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 2) AS device_id,
         TRY_CAST(regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 3) AS TIMESTAMP) AS source_ts,
         regexp_extract(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$', 3) AS t
  FROM results
  WHERE regexp_matches(remark, '^\[([^\]]*)\]設備編號：(.*) 來源時間：(.*)$')
)
SELECT site_id, station_id, sensor_id, slot, fetched_at, feed, device_id, source_ts,
       CAST(floor(date_diff('microsecond', source_ts, slot) / 60000000.0) AS BIGINT) AS lag_minutes
FROM p
WHERE source_ts IS NOT NULL AND regexp_matches(t, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
