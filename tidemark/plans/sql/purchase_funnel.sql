-- Pairs of shopper and SKU that were viewed, carted after that, ordered after that, and paid (text times at UTC+8).
WITH j AS (SELECT CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') THEN CAST(line AS JSON) END AS v
           FROM app_log),
v AS (
  SELECT CAST(v->>'$.common.uid' AS BIGINT) AS user_id, CAST(v->>'$.page.item' AS BIGINT) AS sku_id,
         min(CAST(v->>'$.ts' AS BIGINT)) AS viewed_at
  FROM j
  WHERE v->>'$.page.page_id' = 'good_detail' AND v->>'$.page.item_type' = 'sku_id'
    AND regexp_full_match(v->>'$.common.uid', '-?[0-9]+') AND regexp_full_match(v->>'$.page.item', '-?[0-9]+')
    AND json_type(v, '$.common.mid') = 'VARCHAR' AND v->>'$.common.mid' <> ''
    AND regexp_full_match(v->>'$.ts', '-?[0-9]+') AND coalesce(CAST(v->'$.start' AS VARCHAR), '{}') IN ('{}', 'null')
  GROUP BY ALL),
a AS (SELECT user_id, sku_id, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 AS t
      FROM sku_actions WHERE kind = 'cart' AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
c AS (SELECT v.user_id, v.sku_id, min(t) AS carted_at
      FROM v JOIN a ON a.user_id = v.user_id AND a.sku_id = v.sku_id AND t >= viewed_at GROUP BY ALL),
o AS (SELECT id, user_id, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 AS t FROM order_info
      WHERE regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
d AS (SELECT order_id, sku_id, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 AS t FROM order_detail),
b AS (SELECT c.user_id, c.sku_id, bool_or(o.id IN (SELECT order_id FROM payment_info)) AS paid
      FROM c JOIN o ON o.user_id = c.user_id AND o.t >= carted_at
      JOIN d ON d.order_id = o.id AND d.sku_id = c.sku_id AND abs(d.t - o.t) <= 5000 GROUP BY ALL)
SELECT TRY_CAST(s.attrs['CATEGORY3_ID'] AS BIGINT) AS category3_id, c3.attrs['NAME'] AS category3_name,
       count(*), count(carted_at), count(b.user_id), count(*) FILTER (b.paid)
FROM v LEFT JOIN c ON c.user_id = v.user_id AND c.sku_id = v.sku_id
LEFT JOIN b ON b.user_id = v.user_id AND b.sku_id = v.sku_id
LEFT JOIN dim_rows s ON s.dim_table = 'DIM_SKU_INFO' AND s.id = CAST(v.sku_id AS VARCHAR)
LEFT JOIN dim_rows c3 ON c3.dim_table = 'DIM_BASE_CATEGORY3' AND c3.id = s.attrs['CATEGORY3_ID']
GROUP BY 1, 2
