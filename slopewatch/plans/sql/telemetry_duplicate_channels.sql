SELECT device_id, title, count(*) AS channels,
       arg_min(channel, (ts IS NULL, ts, channel)) AS chosen_channel,
       max(ts) AS newest_ts
FROM telemetry_current
GROUP BY 1, 2
HAVING count(*) > 1
