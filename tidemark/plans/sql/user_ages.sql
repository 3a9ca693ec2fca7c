-- Whole 365-day periods from each stored user's birthday to 2026-06-18.
SELECT id, attrs['BIRTHDAY'] AS birthday,
       CAST(floor(datediff('day',
             CASE WHEN regexp_full_match(attrs['BIRTHDAY'], '\d{4}-\d{2}-\d{2}')
                  THEN try_strptime(attrs['BIRTHDAY'], '%Y-%m-%d') END,
             TIMESTAMP '2026-06-18 00:00:00') / 365) AS INTEGER) AS age
FROM dim_rows WHERE dim_table = 'DIM_USER_INFO'
