-- Order lines within five seconds of their order (times at UTC+8), with user, province and product attributes.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS t FROM order_info),
d AS (SELECT *, CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN try_strptime(create_time, '%Y-%m-%d %H:%M:%S') END AS t FROM order_detail),
dims AS (SELECT dim_table, id, attrs FROM dim_rows),
sku AS (SELECT id, TRY_CAST(attrs['SPU_ID'] AS BIGINT) AS spu_id, TRY_CAST(attrs['TM_ID'] AS BIGINT) AS tm_id,
               TRY_CAST(attrs['CATEGORY3_ID'] AS BIGINT) AS category3_id
        FROM dims WHERE dim_table = 'DIM_SKU_INFO')
SELECT d.id AS detail_id, d.order_id, d.sku_id, d.order_price, d.sku_num, d.sku_name, o.province_id, o.order_status,
       o.user_id, o.total_amount, o.activity_reduce_amount, o.coupon_reduce_amount, o.original_total_amount,
       o.feight_fee, CAST(NULL AS DECIMAL(16,2)) AS split_feight_fee, d.split_activity_amount,
       d.split_coupon_amount, d.split_total_amount, o.expire_time, o.create_time, o.operate_time,
       strftime(o.t, '%Y-%m-%d') AS create_date, strftime(o.t, '%H') AS create_hour,
       p.attrs['NAME'] AS province_name, p.attrs['AREA_CODE'] AS province_area_code,
       p.attrs['ISO_CODE'] AS province_iso_code, p.attrs['ISO_3166_2'] AS province_3166_2_code,
       CAST(floor(datediff('day',
            CASE WHEN regexp_full_match(u.attrs['BIRTHDAY'], '\d{4}-\d{2}-\d{2}')
                 THEN try_strptime(u.attrs['BIRTHDAY'], '%Y-%m-%d') END,
            TIMESTAMP '2026-06-18 00:00:00') / 365) AS INTEGER) AS user_age,
       u.attrs['GENDER'] AS user_gender, s.spu_id, s.tm_id, s.category3_id,
       spu.attrs['SPU_NAME'] AS spu_name, tm.attrs['TM_NAME'] AS tm_name, c3.attrs['NAME'] AS category3_name
FROM d JOIN o ON d.order_id = o.id AND d.t BETWEEN o.t - INTERVAL 5 SECOND AND o.t + INTERVAL 5 SECOND
LEFT JOIN dims u ON u.dim_table = 'DIM_USER_INFO' AND u.id = CAST(o.user_id AS VARCHAR)
LEFT JOIN dims p ON p.dim_table = 'DIM_BASE_PROVINCE' AND p.id = CAST(o.province_id AS VARCHAR)
LEFT JOIN sku s ON s.id = CAST(d.sku_id AS VARCHAR)
LEFT JOIN dims spu ON spu.dim_table = 'DIM_SPU_INFO' AND spu.id = CAST(s.spu_id AS VARCHAR)
LEFT JOIN dims tm ON tm.dim_table = 'DIM_BASE_TRADEMARK' AND tm.id = CAST(s.tm_id AS VARCHAR)
LEFT JOIN dims c3 ON c3.dim_table = 'DIM_BASE_CATEGORY3' AND c3.id = CAST(s.category3_id AS VARCHAR)
