-- Rows passing each stage of the log split: all lines, bad lines, launches, pages and display rows.
WITH j AS (SELECT CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') THEN CAST(line AS JSON) END AS v
           FROM app_log),
r AS (
  SELECT v, json_extract_string(v, '$.common.mid') AS mid, json_type(v, '$.common.mid') AS mid_type,
         json_type(v, '$.ts') AS ts_type, json_extract_string(v, '$.ts') AS ts_text,
         json_type(v, '$.start') AS start_type, CAST(json_extract(v, '$.start') AS VARCHAR) AS start,
         CASE WHEN json_type(v, '$.displays') = 'ARRAY' THEN json_array_length(v, '$.displays') ELSE 0 END AS n
  FROM j),
k AS (
  SELECT CASE WHEN NOT coalesce(v IS NOT NULL AND mid_type = 'VARCHAR' AND mid <> ''
                                 AND (ts_type IN ('BIGINT', 'UBIGINT')
                                      OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+'))), false)
                   THEN 'bad'
              WHEN coalesce(start_type, '') = 'OBJECT' AND start <> '{}' THEN 'start'
              ELSE 'page' END AS kind, n
  FROM r)
SELECT 'lines' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM k
UNION ALL SELECT 'bad', CAST(count(*) FILTER (WHERE kind = 'bad') AS BIGINT) FROM k
UNION ALL SELECT 'start', CAST(count(*) FILTER (WHERE kind = 'start') AS BIGINT) FROM k
UNION ALL SELECT 'page', CAST(count(*) FILTER (WHERE kind = 'page') AS BIGINT) FROM k
UNION ALL SELECT 'display', CAST(coalesce(sum(n) FILTER (WHERE kind = 'page'), 0) AS BIGINT) FROM k
