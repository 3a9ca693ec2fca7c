-- Ten-second visitor summary: page views, sessions, time on page, unique visits and bounces by version,
-- channel, area and corrected new-visitor flag.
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
         CASE WHEN json_type(v, '$.page.during_time') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(v, '$.page.during_time') AS BIGINT) END AS during_time
  FROM r WHERE is_record),
c AS (
  SELECT *, CASE WHEN claimed = '1' AND row_number() OVER (PARTITION BY mid, claimed = '1' ORDER BY ts, record_id) > 1
                 THEN '0' ELSE claimed END AS is_new
  FROM recs),
pg AS (SELECT * FROM c WHERE NOT has_start),
visits AS (
  SELECT arg_min(vc, (ts, record_id)) AS vc, arg_min(ch, (ts, record_id)) AS ch, arg_min(ar, (ts, record_id)) AS ar,
         arg_min(is_new, (ts, record_id)) AS is_new, min(ts) AS ts
  FROM pg WHERE coalesce(last_page_id, '') = ''
  GROUP BY mid, strftime(make_timestamp((ts + 28800000) * 1000), '%Y-%m-%d')),
nx AS (
  SELECT *, coalesce(last_page_id, '') = '' AS entry, lead(ts) OVER w AS next_ts,
         lead(coalesce(last_page_id, '') = '') OVER w AS next_entry
  FROM pg WINDOW w AS (PARTITION BY mid ORDER BY ts, record_id)),
m AS (
  SELECT vc, ch, ar, is_new, ts, 0 AS uv, 1 AS pv, CASE WHEN last_page_id IS NULL THEN 1 ELSE 0 END AS sv, 0 AS uj,
         coalesce(during_time, 0) AS dur FROM pg
  UNION ALL SELECT vc, ch, ar, is_new, ts, 1, 0, 0, 0, 0 FROM visits
  UNION ALL SELECT vc, ch, ar, is_new, ts, 0, 0, 0, 1, 0 FROM nx
            WHERE entry AND (next_ts IS NULL OR next_ts - ts >= 10000 OR next_entry))
SELECT strftime(make_timestamp((ts - ts % 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((ts - ts % 10000 + 10000 + 28800000) * 1000), '%Y-%m-%d %H:%M:%S') AS edt,
       vc, ch, ar, is_new, CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
       CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(uj) AS BIGINT) AS uj_ct, CAST(sum(dur) AS BIGINT) AS dur_sum,
       max(ts) AS ts
FROM m GROUP BY ALL
