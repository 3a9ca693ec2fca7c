-- CPU, memory, swap and load metrics as host heartbeats with one reading each.
WITH m AS (
  SELECT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, "timestamp", name,
         trim(fields[CASE WHEN name = 'load' THEN 'load5' ELSE 'usedPercent' END], ' ') AS v
  FROM host_metrics
  WHERE name IN ('cpu', 'mem', 'swap', 'load')
    AND tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL),
r AS (SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     THEN CAST(v AS DOUBLE) END AS x FROM m)
SELECT cluster_name, host_ip, "timestamp", name,
       CASE WHEN name = 'cpu' THEN x END AS cpu_used, CASE WHEN name = 'mem' THEN x END AS mem_used,
       CASE WHEN name = 'swap' THEN x END AS swap_used, CASE WHEN name = 'load' THEN x END AS load5
FROM r
