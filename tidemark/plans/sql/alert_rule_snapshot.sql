-- The current rule per metric name: greatest (updated_at, id).
SELECT name, arg_max(id, (updated_at, id)) AS id, arg_max(measurement, (updated_at, id)) AS measurement,
       arg_max(thresholds, (updated_at, id)) AS thresholds, max(updated_at) AS updated_at
FROM alert_rules GROUP BY name
