-- Outage alerts with each host's last readings at the silent heartbeat, plus one recovery per silence.
WITH m AS (
  SELECT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, "timestamp", name,
         trim(fields[CASE WHEN name = 'load' THEN 'load5' ELSE 'usedPercent' END], ' ') AS v
  FROM host_metrics
  WHERE name IN ('cpu', 'mem', 'swap', 'load')
    AND tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL),
r AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(v AS DOUBLE) END AS x FROM m),
t AS (
  SELECT cluster_name, host_ip, "timestamp",
         max(x) FILTER (WHERE name = 'cpu') AS cpu, max(x) FILTER (WHERE name = 'mem') AS mem,
         max(x) FILTER (WHERE name = 'swap') AS swap, max(x) FILTER (WHERE name = 'load') AS load5
  FROM r GROUP BY ALL),
lr AS (
SELECT cluster_name, host_ip, "timestamp",
       last_value(cpu IGNORE NULLS) OVER w AS cpu_used, last_value(mem IGNORE NULLS) OVER w AS mem_used,
       last_value(swap IGNORE NULLS) OVER w AS swap_used, last_value(load5 IGNORE NULLS) OVER w AS load5
FROM t
WINDOW w AS (PARTITION BY cluster_name, host_ip ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
ts AS (SELECT DISTINCT cluster_name, host_ip, "timestamp" FROM m),
n AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY cluster_name, host_ip ORDER BY "timestamp") AS nxt,
         coalesce((lead("timestamp") OVER (PARTITION BY cluster_name, host_ip ORDER BY "timestamp") - "timestamp" - 1) // 10000,
                  ((SELECT max("timestamp") FROM host_metrics) - "timestamp") // 10000) AS owed
  FROM ts)
SELECT 'outage' AS type, n.cluster_name, n.host_ip, n."timestamp" AS trigger_time, CAST(a AS INTEGER) AS alert_no,
       n."timestamp" + a * 10000 AS fired_at, false AS recover, CAST(NULL AS BIGINT) AS recover_time,
       lr.cpu_used, lr.mem_used, lr.swap_used, lr.load5
FROM n JOIN lr ON lr.cluster_name = n.cluster_name AND lr.host_ip = n.host_ip AND lr."timestamp" = n."timestamp",
     range(1, least(n.owed, 61) + 1) AS r(a)
WHERE n.owed >= 1
UNION ALL
SELECT 'outage', cluster_name, host_ip, "timestamp", 0, nxt, true, nxt, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE),
       CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
FROM n WHERE nxt - "timestamp" > 10000
