SELECT device_id, channel, title, ts,
       CAST(floor(date_diff('microsecond', ts, TIMESTAMP '2025-03-31 00:03:20') / 60000000.0) AS BIGINT) AS age_minutes,
       reading IS NULL AS reading_null
FROM telemetry_current
WHERE title IN ('傾斜X', '傾斜Y', '伸縮計', '地下水位')
