-- Entry pages followed by another entry page, or by no page within ten seconds, per device.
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
         json_extract_string(v, '$.page.last_page_id') AS last_page_id
  FROM r WHERE is_record)
, pg AS (
  SELECT record_id, mid, ts, page_id, coalesce(last_page_id, '') = '' AS entry,
         lead(ts) OVER w AS next_ts, lead(coalesce(last_page_id, '') = '') OVER w AS next_entry
  FROM recs WHERE NOT has_start
  WINDOW w AS (PARTITION BY mid ORDER BY ts, record_id))
SELECT record_id, mid, ts, page_id FROM pg
WHERE entry AND (next_ts IS NULL OR next_ts - ts >= 10000 OR next_entry)
