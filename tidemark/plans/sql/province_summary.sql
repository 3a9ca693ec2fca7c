-- Ten-second order count and amount per province over order lines within five seconds of their order.
WITH o AS (SELECT *, CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 END AS ms
           FROM order_info),
d AS (SELECT *, CASE WHEN regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                     THEN epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 END AS ms
      FROM order_detail),
w AS (SELECT o.id AS order_id, o.province_id, o.total_amount, o.ms FROM d JOIN o
      ON d.order_id = o.id AND d.ms BETWEEN o.ms - 5000 AND o.ms + 5000),
p AS (SELECT id, attrs['NAME'] AS n, attrs['AREA_CODE'] AS a, attrs['ISO_CODE'] AS i, attrs['ISO_3166_2'] AS s
      FROM dim_rows WHERE dim_table = 'DIM_BASE_PROVINCE')
SELECT strftime(make_timestamp((w.ms - w.ms % 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w.ms - w.ms % 10000 + 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       w.province_id, p.n AS province_name, p.a AS province_area_code, p.i AS province_iso_code,
       p.s AS province_3166_2_code, CAST(sum(w.total_amount) AS DECIMAL(16,2)) AS order_amount,
       count(DISTINCT w.order_id) AS order_count, max(w.ms) AS ts
FROM w LEFT JOIN p ON p.id = CAST(w.province_id AS VARCHAR)
GROUP BY ALL
