-- Local (UTC+8) text labels of each distinct metric time and its ten-second window.
WITH t AS (SELECT DISTINCT "timestamp" AS ms FROM host_metrics)
SELECT ms AS "timestamp",
       strftime(make_timestamp((ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS local_time,
       strftime(make_timestamp((ms + 28800000) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS local_ms,
       strftime(make_timestamp((ms - ms % 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS window_stt,
       strftime(make_timestamp((ms - ms % 10000 + 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS window_edt,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%gZ') AS utc_iso
FROM t
