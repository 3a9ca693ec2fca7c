-- Every raw line with its local (UTC+8) arrival day.
SELECT record_id, strftime(make_timestamp((epoch_ms(arrived_at) + 28800000) * 1000), '%Y-%m-%d') AS ingest_date,
       line
FROM app_log
