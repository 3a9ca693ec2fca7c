-- Each host's latest non-null CPU, memory, swap and load readings at every heartbeat time.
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
  FROM r GROUP BY ALL)
SELECT cluster_name, host_ip, "timestamp",
       last_value(cpu IGNORE NULLS) OVER w AS cpu_used, last_value(mem IGNORE NULLS) OVER w AS mem_used,
       last_value(swap IGNORE NULLS) OVER w AS swap_used, last_value(load5 IGNORE NULLS) OVER w AS load5
FROM t
WINDOW w AS (PARTITION BY cluster_name, host_ip ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
