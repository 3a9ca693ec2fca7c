-- Distinct order lines with the SKU dimension's name and list price.
WITH l AS (SELECT DISTINCT ON (id) id, sku_id, sku_name FROM order_detail),
d AS (SELECT id, attrs['SKU_NAME'] AS dim_sku_name, TRY_CAST(attrs['PRICE'] AS DECIMAL(16,2)) AS list_price
      FROM dim_rows WHERE dim_table = 'DIM_SKU_INFO')
SELECT l.id, l.sku_id, l.sku_name, d.dim_sku_name, d.list_price
FROM l LEFT JOIN d ON d.id = CAST(l.sku_id AS VARCHAR)
