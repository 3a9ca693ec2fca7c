-- Phrases typed on search-result pages, exactly as sent, from page records (JSON objects with a non-empty
-- text common.mid, an integer or quoted-integer ts, and no non-empty start object).
WITH j AS (SELECT record_id, CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{')
                                  THEN CAST(line AS JSON) END AS v
           FROM app_log),
r AS (
  SELECT record_id, json_extract_string(v, '$.common.mid') AS mid, json_type(v, '$.common.mid') AS mid_type,
         json_type(v, '$.ts') AS ts_type, json_extract_string(v, '$.ts') AS ts_text,
         json_type(v, '$.start') AS start_type, CAST(json_extract(v, '$.start') AS VARCHAR) AS start,
         json_extract_string(v, '$.page.last_page_id') AS last_page_id,
         json_extract_string(v, '$.page.item_type') AS item_type, json_extract_string(v, '$.page.item') AS item
  FROM j WHERE v IS NOT NULL)
SELECT record_id, mid, CAST(ts_text AS BIGINT) AS ts, item AS phrase FROM r
WHERE mid_type = 'VARCHAR' AND mid <> ''
  AND (ts_type IN ('BIGINT', 'UBIGINT') OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+')))
  AND NOT (coalesce(start_type, '') = 'OBJECT' AND start <> '{}')
  AND last_page_id = 'search' AND item_type = 'keyword' AND item IS NOT NULL
