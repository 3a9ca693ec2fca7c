-- One row per display element of page records, with its 1-based position and the page's fields.
WITH j AS (SELECT record_id, arrived_at, line,
                  CASE WHEN json_valid(line) AND regexp_matches(line, '^[ \t\n\r]*\{') THEN CAST(line AS JSON) END AS v
           FROM app_log),
p AS (
  SELECT record_id, arrived_at, line, v, json_extract_string(v, '$.common.mid') AS mid,
         json_type(v, '$.common.mid') AS mid_type, json_type(v, '$.ts') AS ts_type,
         json_extract_string(v, '$.ts') AS ts_text, json_type(v, '$.start') AS start_type,
         CAST(json_extract(v, '$.start') AS VARCHAR) AS start_text
  FROM j),
r AS (
  SELECT *, coalesce(v IS NOT NULL AND mid_type = 'VARCHAR' AND mid <> ''
                     AND (ts_type IN ('BIGINT', 'UBIGINT')
                          OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+'))), false) AS is_record,
         coalesce(start_type = 'OBJECT' AND start_text <> '{}', false) AS has_start
  FROM p),
recs AS (
  SELECT record_id, arrived_at, mid, CAST(ts_text AS BIGINT) AS ts, has_start,
         json_extract_string(v, '$.common.is_new') AS claimed, json_extract_string(v, '$.common.vc') AS vc,
         json_extract_string(v, '$.common.ch') AS ch, json_extract_string(v, '$.common.ar') AS ar,
         json_extract_string(v, '$.page.page_id') AS page_id,
         json_extract_string(v, '$.page.last_page_id') AS last_page_id,
         CASE WHEN json_type(v, '$.displays') = 'ARRAY' THEN json_extract(v, '$.displays') END AS displays
  FROM r WHERE is_record),
e AS (
  SELECT record_id, mid, ts, page_id, i + 1 AS display_pos, json_extract(displays, '$[' || i || ']') AS d
  FROM (SELECT *, unnest(range(CAST(json_array_length(displays) AS BIGINT))) AS i FROM recs WHERE NOT has_start AND displays IS NOT NULL))
SELECT record_id, CAST(display_pos AS INTEGER) AS display_pos, mid, ts, page_id,
       json_extract_string(d, '$.item') AS item, json_extract_string(d, '$.item_type') AS item_type,
       json_extract_string(d, '$.display_type') AS display_type,
       CASE WHEN json_type(d, '$.pos_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(d, '$.pos_id') AS BIGINT)
            WHEN json_type(d, '$.pos_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(d, '$.pos_id'), '-?[0-9]+')
            THEN CAST(json_extract_string(d, '$.pos_id') AS BIGINT) END AS pos_id
FROM e
