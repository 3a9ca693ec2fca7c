-- The threshold test against the rule version in force at each metric's time (an as-of join).
WITH v AS (SELECT name, epoch_ms(updated_at) AS valid_from, arg_max(id, id) AS rule_id,
                  arg_max(measurement, id) AS measurement, arg_max(thresholds, id) AS thresholds
           FROM alert_rules GROUP BY name, epoch_ms(updated_at)),
j AS (
  SELECT m.*, v.rule_id, trim(m.fields[v.measurement], ' ') AS val, trim(v.thresholds, ' ') AS th
  FROM host_metrics m ASOF JOIN v ON m.name = v.name AND m."timestamp" >= v.valid_from),
n AS (
  SELECT *, CASE WHEN regexp_full_match(val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(val AS DOUBLE) END AS value,
            CASE WHEN regexp_full_match(th, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(th AS DOUBLE) END AS threshold,
            coalesce(lower(tags['recover']) = 'true', false) AS rec
  FROM j)
SELECT name AS type, "timestamp", rule_id, value, threshold, fields, tags, rec AS recover,
       "timestamp" AS trigger_time, CASE WHEN rec THEN "timestamp" END AS recover_time
FROM n WHERE value > threshold
