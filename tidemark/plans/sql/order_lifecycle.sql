-- Orders with their milestones and payments, from distinct captured changes in capture order.
WITH c AS (
  SELECT change_id, captured_at, op, split_part(topic, '.', 3) AS tab, after,
         CAST(coalesce(after->>'$.id', before->>'$.id') AS BIGINT) AS id,
         row_number() OVER (ORDER BY captured_at, change_id) AS n
  FROM (SELECT DISTINCT change_id, captured_at, op, topic, after, "before" AS before FROM trade_changes)
), p AS (
  SELECT id, CAST(arg_max(after->>'$.order_id', n) FILTER ((after->>'$.order_id') IS NOT NULL) AS BIGINT) AS order_id,
         CAST(arg_max(after->>'$.total_amount', n) FILTER ((after->>'$.total_amount') IS NOT NULL) AS DECIMAL(16,2)) AS amount
  FROM c WHERE tab = 'payment_info' AND id IS NOT NULL GROUP BY id HAVING arg_max(op, n) <> 'DELETE'
), o AS (
  SELECT id, arg_max(after->>'$.order_status', n) FILTER ((after->>'$.order_status') IS NOT NULL) AS order_status,
         arg_max(op, n) = 'DELETE' AS deleted, min(captured_at) AS first_seen,
         min(captured_at) FILTER ((after->>'$.order_status') = '1002') AS paid_at,
         min(captured_at) FILTER ((after->>'$.order_status') = '1003') AS cancelled_at,
         min(captured_at) FILTER ((after->>'$.order_status') = '1004') AS finished_at,
         min(captured_at) FILTER ((after->>'$.order_status') = '1005') AS refund_at,
         min(captured_at) FILTER ((after->>'$.order_status') = '1006') AS refunded_at,
         CAST(arg_max(after->>'$.total_amount', n) FILTER ((after->>'$.total_amount') IS NOT NULL) AS DECIMAL(16,2)) AS total_amount
  FROM c WHERE tab = 'order_info' AND id IS NOT NULL GROUP BY id
)
SELECT o.id, order_status, deleted, first_seen, paid_at, cancelled_at, finished_at, refund_at, refunded_at, total_amount,
       (SELECT count(*) FROM p WHERE p.order_id = o.id) AS payment_ct,
       (SELECT coalesce(sum(amount), 0) FROM p WHERE p.order_id = o.id) AS paid_amount,
       (SELECT coalesce(sum(amount), 0) FROM p WHERE p.order_id = o.id) - total_amount AS balance
FROM o
