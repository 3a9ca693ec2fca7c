-- Rows seen and the latest reported value per host and metric name.
WITH m AS (
  SELECT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, name, "timestamp",
         trim(fields[CASE name WHEN 'load' THEN 'load5' WHEN 'net' THEN 'bytesSent' ELSE 'usedPercent' END], ' ') AS v,
         name IN ('cpu', 'mem', 'swap', 'disk', 'load', 'net') AS known
  FROM host_metrics WHERE tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL),
x AS (SELECT *, CASE WHEN known AND regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(v AS DOUBLE) END AS value FROM m),
t AS (SELECT cluster_name, host_ip, name, "timestamp", count(*) AS n, max(value) AS value FROM x GROUP BY ALL)
SELECT cluster_name, host_ip, name, CAST(sum(n) AS BIGINT) AS rows_seen, max("timestamp") AS last_timestamp,
       list(value ORDER BY "timestamp" DESC)[1] AS last_value
FROM t GROUP BY cluster_name, host_ip, name
