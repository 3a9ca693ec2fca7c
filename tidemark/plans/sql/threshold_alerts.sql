-- Metrics whose measured field is strictly above the threshold of the lowest-id rule of their name.
WITH r AS (SELECT name, arg_min(id, id) AS rule_id, arg_min(measurement, id) AS measurement,
                  arg_min(thresholds, id) AS thresholds
           FROM alert_rules GROUP BY name),
j AS (
  SELECT m.*, r.rule_id, trim(m.fields[r.measurement], ' ') AS v, trim(r.thresholds, ' ') AS th
  FROM host_metrics m JOIN r ON m.name = r.name),
n AS (
  SELECT *, CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value,
            CASE WHEN regexp_full_match(th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(th AS DOUBLE) END AS threshold,
            coalesce(lower(tags['recover']) = 'true', false) AS rec
  FROM j)
SELECT name AS type, "timestamp", rule_id, value, threshold, fields, tags, rec AS recover,
       "timestamp" AS trigger_time, CASE WHEN rec THEN "timestamp" END AS recover_time
FROM n WHERE value > threshold
