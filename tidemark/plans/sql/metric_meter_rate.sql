-- Per host: events per five-second tick and the one-minute exponentially weighted rate per second,
-- stepped through every tick (empty ones included) from the host's first to its last.
WITH RECURSIVE t AS (
  SELECT tags['cluster_name'] AS cluster_name, tags['host_ip'] AS host_ip, "timestamp" // 5000 AS k, count(*) AS n
  FROM host_metrics WHERE tags['cluster_name'] IS NOT NULL AND tags['host_ip'] IS NOT NULL
  GROUP BY ALL),
b AS (SELECT cluster_name, host_ip, min(k) AS k0, max(k) AS k1 FROM t GROUP BY ALL),
g AS (
  SELECT b.cluster_name, b.host_ip, r.k, coalesce(t.n, 0) AS n
  FROM b, LATERAL (SELECT unnest(range(b.k0, b.k1 + 1)) AS k) r
  LEFT JOIN t ON t.cluster_name = b.cluster_name AND t.host_ip = b.host_ip AND t.k = r.k),
rate(cluster_name, host_ip, k, n, r) AS (
  SELECT g.cluster_name, g.host_ip, g.k, g.n, g.n / 5.0
  FROM g JOIN b ON g.cluster_name = b.cluster_name AND g.host_ip = b.host_ip AND g.k = b.k0
  UNION ALL
  SELECT g.cluster_name, g.host_ip, g.k, g.n, rate.r + (1 - exp(-5.0 / 60)) * (g.n / 5.0 - rate.r)
  FROM rate JOIN g ON g.cluster_name = rate.cluster_name AND g.host_ip = rate.host_ip AND g.k = rate.k + 1)
SELECT cluster_name, host_ip, k * 5000 AS tick_start, CAST(n AS BIGINT) AS event_count, r AS rate_per_sec
FROM rate WHERE n > 0
