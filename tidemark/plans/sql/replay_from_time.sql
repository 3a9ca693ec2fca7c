-- The raw log re-read from each partition's first offset arriving at or after 2026-06-17 16:00:00 UTC.
WITH s AS (SELECT log_partition, min(log_offset) AS start FROM app_log
           WHERE epoch_ms(arrived_at) >= 1781712000000 GROUP BY log_partition)
SELECT a.record_id, a.log_partition, a.log_offset, a.arrived_at, a.line
FROM app_log a JOIN s ON a.log_partition = s.log_partition AND a.log_offset >= s.start
