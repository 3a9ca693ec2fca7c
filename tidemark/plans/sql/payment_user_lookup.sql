-- Distinct payments with the paying user's stored gender and login name.
WITH p AS (SELECT DISTINCT ON (id) id, order_id, user_id, total_amount FROM payment_info),
u AS (SELECT id, attrs['GENDER'] AS gender, attrs['LOGIN_NAME'] AS login_name
      FROM dim_rows WHERE dim_table = 'DIM_USER_INFO')
SELECT p.id, p.order_id, p.user_id, p.total_amount, u.gender, u.login_name
FROM p LEFT JOIN u ON u.id = CAST(p.user_id AS VARCHAR)
