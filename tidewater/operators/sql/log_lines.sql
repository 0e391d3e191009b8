-- Common table expressions over app_log for the DuckDB reference queries:
-- one row per distinct seq with the parsed record (null unless the line is a
-- JSON object), typed fields, the first failing check and the UTC date.
lines AS (SELECT DISTINCT seq, arrival_ts, value FROM app_log),
parsed AS (
  SELECT seq, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
              THEN TRY_CAST(value AS JSON) END AS j
  FROM lines
),
typed AS (
  SELECT *,
    json_type(j, '$.ts') AS ts_type, j->>'$.ts' AS ts_text,
    json_type(j, '$.page.during_time') AS dur_type, j->>'$.page.during_time' AS dur_text,
    json_type(j, '$.start.loading_time') AS lt_type, j->>'$.start.loading_time' AS lt_text,
    json_type(j, '$.err.error_code') AS ec_type, j->>'$.err.error_code' AS ec_text
  FROM parsed
),
log_lines AS (
SELECT seq, arrival_ts, value, j,
  CASE WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ts_text AS BIGINT)
       WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+') THEN TRY_CAST(ts_text AS BIGINT)
       WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN epoch_ms(TRY_STRPTIME(ts_text, '%Y-%m-%d %H:%M:%S')) END AS ts,
  CASE WHEN dur_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dur_text AS BIGINT)
       WHEN dur_type = 'VARCHAR' AND regexp_full_match(dur_text, '-?[0-9]+') THEN TRY_CAST(dur_text AS BIGINT) END AS during_time,
  CASE WHEN lt_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(lt_text AS BIGINT)
       WHEN lt_type = 'VARCHAR' AND regexp_full_match(lt_text, '-?[0-9]+') THEN TRY_CAST(lt_text AS BIGINT) END AS loading_time,
  CASE WHEN ec_type IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ec_text AS BIGINT)
       WHEN ec_type = 'VARCHAR' AND regexp_full_match(ec_text, '-?[0-9]+') THEN TRY_CAST(ec_text AS BIGINT) END AS error_code,
  coalesce(json_type(j, '$.common') = 'OBJECT', false) AS has_common,
  CASE WHEN json_type(j, '$.common.mid') = 'VARCHAR' THEN j->>'$.common.mid' END AS mid,
  coalesce(json_type(j, '$.start') = 'OBJECT', false) AS has_start,
  coalesce(json_type(j, '$.page') = 'OBJECT', false) AS has_page,
  coalesce(json_type(j, '$.err') = 'OBJECT', false) AS has_err,
  j->>'$.common.is_new' AS is_new, j->>'$.common.ch' AS ch, j->>'$.common.vc' AS vc, j->>'$.common.ar' AS ar,
  j->>'$.page.page_id' AS page_id, j->>'$.page.last_page_id' AS last_page_id,
  j->>'$.page.item_type' AS item_type, j->>'$.page.item' AS item,
  j->>'$.start.entry' AS entry
FROM typed
),
log_checked AS (
SELECT *,
  CASE WHEN j IS NULL THEN 'not_object'
       WHEN NOT has_common THEN 'no_common'
       WHEN mid IS NULL OR mid = '' THEN 'no_mid'
       WHEN ts IS NULL THEN 'bad_ts'
       WHEN NOT (has_start OR has_page) THEN 'no_start_or_page' END AS reason,
  DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS dt
FROM log_lines
)
