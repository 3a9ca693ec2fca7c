-- Sales of distinct order lines per hour, province, brand and category, less the distinct refunds of their orders and SKUs.
WITH o AS (SELECT DISTINCT id, province_id, try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS t FROM order_info
           WHERE regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
d AS (SELECT DISTINCT id, order_id, sku_id, sku_num, split_total_amount,
             try_strptime(create_time, '%Y-%m-%d %H:%M:%S') AS t FROM order_detail),
sku AS (SELECT id, TRY_CAST(attrs['TM_ID'] AS BIGINT) AS tm_id, TRY_CAST(attrs['CATEGORY3_ID'] AS BIGINT) AS category3_id
        FROM dim_rows WHERE dim_table = 'DIM_SKU_INFO'),
lines AS (
  SELECT strftime(o.t, '%Y-%m-%d') AS create_date, strftime(o.t, '%H') AS create_hour, province_id, tm_id, category3_id,
         order_id, sku_id, sku_num, split_total_amount
  FROM d JOIN o ON d.order_id = o.id AND d.t BETWEEN o.t - INTERVAL 5 SECOND AND o.t + INTERVAL 5 SECOND
  LEFT JOIN sku ON sku.id = CAST(sku_id AS VARCHAR)),
s AS (SELECT create_date, create_hour, province_id, tm_id, category3_id, count(DISTINCT order_id) AS order_ct,
             sum(sku_num) AS units, sum(split_total_amount) AS sales FROM lines GROUP BY ALL),
f AS (SELECT DISTINCT event_id, order_id, sku_id, refund_amount FROM sku_actions WHERE kind = 'refund'),
r AS (SELECT create_date, create_hour, province_id, tm_id, category3_id, sum(refund_amount) AS refunds
      FROM (SELECT DISTINCT create_date, create_hour, province_id, tm_id, category3_id, order_id, sku_id FROM lines)
      JOIN f USING (order_id, sku_id) GROUP BY ALL)
SELECT s.create_date, s.create_hour, s.province_id, p.attrs['NAME'], s.tm_id, tm.attrs['TM_NAME'], s.category3_id,
       c3.attrs['NAME'], order_ct, units, sales, coalesce(refunds, 0), sales - coalesce(refunds, 0)
FROM s LEFT JOIN r ON r.create_date = s.create_date AND r.create_hour = s.create_hour
  AND r.province_id IS NOT DISTINCT FROM s.province_id AND r.tm_id IS NOT DISTINCT FROM s.tm_id
  AND r.category3_id IS NOT DISTINCT FROM s.category3_id
LEFT JOIN dim_rows p ON p.dim_table = 'DIM_BASE_PROVINCE' AND p.id = CAST(s.province_id AS VARCHAR)
LEFT JOIN dim_rows tm ON tm.dim_table = 'DIM_BASE_TRADEMARK' AND tm.id = CAST(s.tm_id AS VARCHAR)
LEFT JOIN dim_rows c3 ON c3.dim_table = 'DIM_BASE_CATEGORY3' AND c3.id = CAST(s.category3_id AS VARCHAR)
