-- One recovery per heartbeat gap longer than ten seconds.
WITH t AS (
  SELECT DISTINCT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, "timestamp"
  FROM host_metrics
  WHERE name IN ('cpu', 'mem', 'swap', 'load')
    AND tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL),
n AS (SELECT *, lead("timestamp") OVER (PARTITION BY cluster_name, host_ip ORDER BY "timestamp") AS nxt FROM t)
SELECT cluster_name, host_ip, "timestamp" AS trigger_time, nxt AS recover_time FROM n WHERE nxt - "timestamp" > 10000
