-- Service log events at level exactly 'error'.
SELECT type, "timestamp", level, message, tags FROM service_logs WHERE level = 'error'
