-- Per host: all CPU readings counted, and min, max, mean and interpolated p75 of the last 500 by time.
WITH c AS (
  SELECT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, "timestamp",
         trim(fields['usedPercent'], ' ') AS v
  FROM host_metrics
  WHERE name = 'cpu' AND tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL),
x AS (SELECT cluster_name, host_ip, "timestamp", CAST(v AS DOUBLE) AS x FROM c
      WHERE regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')),
n AS (SELECT cluster_name, host_ip, count(*) AS reading_count FROM x GROUP BY ALL),
last AS (SELECT *, row_number() OVER (PARTITION BY cluster_name, host_ip ORDER BY "timestamp" DESC, x DESC) AS rn
         FROM x QUALIFY rn <= 500),
s AS (SELECT cluster_name, host_ip, min(x) AS min_used, max(x) AS max_used, avg(x) AS mean_used,
             list_sort(list(x)) AS xs, count(*) AS k FROM last GROUP BY ALL),
q AS (SELECT *, 0.75 * (k + 1) AS p FROM s)
SELECT q.cluster_name, q.host_ip, n.reading_count, min_used, max_used, mean_used,
       CASE WHEN p < 1 THEN xs[1] WHEN p >= k THEN xs[k]
            ELSE xs[CAST(floor(p) AS BIGINT)] + (p - floor(p)) * (xs[CAST(floor(p) AS BIGINT) + 1] - xs[CAST(floor(p) AS BIGINT)])
       END AS p75_used
FROM q JOIN n USING (cluster_name, host_ip)
