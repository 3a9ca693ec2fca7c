-- Strict parse of each distinct order's creation time to epoch ms at UTC+8, with a validity flag.
WITH o AS (SELECT DISTINCT ON (id) id, create_time FROM order_info),
p AS (
  SELECT id, create_time,
         CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM o)
SELECT id, create_time, epoch_ms(t) - 28800000 AS create_ms, t IS NOT NULL AS valid FROM p
