-- Distinct orders with their province name.
WITH o AS (SELECT DISTINCT ON (id) id, province_id FROM order_info),
d AS (SELECT id, attrs['NAME'] AS province_name FROM dim_rows WHERE dim_table = 'DIM_BASE_PROVINCE')
SELECT o.id, o.province_id, d.province_name FROM o LEFT JOIN d ON d.id = CAST(o.province_id AS VARCHAR)
