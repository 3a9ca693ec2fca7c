-- Date, two-digit hour and epoch ms of each distinct order's local (UTC+8) creation time.
WITH o AS (SELECT DISTINCT ON (id) id, create_time FROM order_info),
p AS (
  SELECT id, create_time,
         CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM o)
SELECT id, create_time, strftime(t, '%Y-%m-%d') AS create_date, strftime(t, '%H') AS create_hour,
       epoch_ms(t) - 28800000 AS create_ts
FROM p
