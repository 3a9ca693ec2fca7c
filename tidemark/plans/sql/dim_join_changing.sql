-- Each distinct order with the user's gender from the latest user change captured at or before the order time.
WITH c AS (SELECT DISTINCT ON (change_id) * FROM db_changes),
v AS (
  SELECT CASE WHEN upper(op) = 'DELETE' THEN json_extract_string(before, '$.id') ELSE json_extract_string(after, '$.id') END AS uid,
         epoch_ms(captured_at) AS at_ms, change_id, upper(op) AS op, json_extract_string(after, '$.gender') AS gender
  FROM c WHERE split_part(topic, '.', 3) = 'user_info'),
v1 AS (SELECT uid, at_ms, arg_max(op, change_id) AS op, arg_max(gender, change_id) AS gender
       FROM v WHERE uid IS NOT NULL GROUP BY uid, at_ms),
o AS (
  SELECT DISTINCT ON (id) id, user_id, create_time,
         CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 END AS ms
  FROM order_info)
SELECT o.id, o.user_id, o.create_time, CASE WHEN v1.op <> 'DELETE' THEN v1.gender END AS user_gender
FROM o ASOF LEFT JOIN v1 ON v1.uid = CAST(o.user_id AS VARCHAR) AND o.ms >= v1.at_ms
