-- Page records per device: JSON objects with a non-empty text common.mid, an integer ts
-- (quoted integers accepted) and no non-empty start object.
WITH j AS (SELECT CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') THEN CAST(line AS JSON) END AS v
           FROM app_log),
r AS (
  SELECT json_extract_string(v, '$.common.mid') AS mid, json_type(v, '$.common.mid') AS mid_type,
         json_type(v, '$.ts') AS ts_type, json_extract_string(v, '$.ts') AS ts_text,
         json_type(v, '$.start') AS start_type, json_extract(v, '$.start') AS start
  FROM j WHERE v IS NOT NULL)
SELECT mid, count(*) AS pv FROM r
WHERE mid_type = 'VARCHAR' AND mid <> ''
  AND (ts_type IN ('BIGINT', 'UBIGINT') OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+')))
  AND NOT (coalesce(start_type, '') = 'OBJECT' AND CAST(start AS VARCHAR) <> '{}')
GROUP BY mid
