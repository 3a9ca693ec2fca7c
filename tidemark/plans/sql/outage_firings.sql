-- An alert for each ten seconds of host silence, at most 61 per silence.
WITH t AS (
  SELECT DISTINCT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, "timestamp"
  FROM host_metrics
  WHERE name IN ('cpu', 'mem', 'swap', 'load')
    AND tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL),
n AS (
  SELECT *, coalesce((lead("timestamp") OVER (PARTITION BY cluster_name, host_ip ORDER BY "timestamp")
                      - "timestamp" - 1) // 10000,
                     ((SELECT max("timestamp") FROM host_metrics) - "timestamp") // 10000) AS owed
  FROM t)
SELECT cluster_name, host_ip, "timestamp" AS trigger_time, CAST(a AS INTEGER) AS alert_no,
       "timestamp" + a * 10000 AS fired_at
FROM n, range(1, least(owed, 61) + 1) AS r(a)
WHERE owed >= 1
