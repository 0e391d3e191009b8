-- Common table expressions over db_changes: one row per line with the parsed
-- envelope, the first failing check and the routing key.
change_lines AS (
SELECT seq, value,
       CASE WHEN json_valid(value) AND json_type(TRY_CAST(value AS JSON)) = 'OBJECT'
            THEN TRY_CAST(value AS JSON) END AS j
FROM db_changes
),
change_checked AS (
SELECT seq, value, j,
  CASE WHEN j IS NULL THEN 'not_object'
       WHEN coalesce(json_type(j, '$.data'), '') <> 'OBJECT' THEN 'no_data'
       WHEN coalesce(json_type(j, '$.table'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.type'), 'NULL') = 'NULL'
         THEN 'no_table_or_type' END AS reason,
  j->>'$.table' AS source_table, j->>'$.type' AS operate_type, json_extract(j, '$.data') AS data
FROM change_lines
),
valid_changes AS (
SELECT * FROM change_checked WHERE reason IS NULL
),
typed_changes AS (
SELECT *,
  CASE WHEN json_type(data, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data->>'$.id' AS BIGINT)
       WHEN json_type(data, '$.id') = 'VARCHAR' AND regexp_full_match(data->>'$.id', '-?[0-9]+') THEN TRY_CAST(data->>'$.id' AS BIGINT) END AS row_id,
  CASE WHEN json_type(data, '$.order_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data->>'$.order_id' AS BIGINT)
       WHEN json_type(data, '$.order_id') = 'VARCHAR' AND regexp_full_match(data->>'$.order_id', '-?[0-9]+') THEN TRY_CAST(data->>'$.order_id' AS BIGINT) END AS order_id,
  CASE WHEN json_type(data, '$.sku_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data->>'$.sku_id' AS BIGINT)
       WHEN json_type(data, '$.sku_id') = 'VARCHAR' AND regexp_full_match(data->>'$.sku_id', '-?[0-9]+') THEN TRY_CAST(data->>'$.sku_id' AS BIGINT) END AS sku_id,
  CASE WHEN json_type(data, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data->>'$.user_id' AS BIGINT)
       WHEN json_type(data, '$.user_id') = 'VARCHAR' AND regexp_full_match(data->>'$.user_id', '-?[0-9]+') THEN TRY_CAST(data->>'$.user_id' AS BIGINT) END AS user_id,
  CASE WHEN json_type(data, '$.province_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data->>'$.province_id' AS BIGINT)
       WHEN json_type(data, '$.province_id') = 'VARCHAR' AND regexp_full_match(data->>'$.province_id', '-?[0-9]+') THEN TRY_CAST(data->>'$.province_id' AS BIGINT) END AS province_id,
  CASE WHEN json_type(data, '$.sku_num') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(data->>'$.sku_num' AS BIGINT)
       WHEN json_type(data, '$.sku_num') = 'VARCHAR' AND regexp_full_match(data->>'$.sku_num', '-?[0-9]+') THEN TRY_CAST(data->>'$.sku_num' AS BIGINT) END AS sku_num,
  CASE WHEN json_type(data, '$.create_time') = 'VARCHAR' THEN TRY_STRPTIME(data->>'$.create_time', '%Y-%m-%d %H:%M:%S') END AS create_time,
  CASE WHEN json_type(data, '$.operate_time') = 'VARCHAR' THEN TRY_STRPTIME(data->>'$.operate_time', '%Y-%m-%d %H:%M:%S') END AS operate_time,
  TRY_CAST(data->>'$.total_amount' AS DECIMAL(18,2)) AS total_amount,
  TRY_CAST(data->>'$.split_total_amount' AS DECIMAL(18,2)) AS split_total_amount
FROM valid_changes
),
first_inserts AS (
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table, row_id ORDER BY seq) AS rn
  FROM typed_changes WHERE operate_type = 'insert' AND row_id IS NOT NULL
) WHERE rn = 1
),
wide_lines AS (
SELECT d.row_id AS detail_id, d.order_id, d.sku_id, d.data->>'$.sku_name' AS sku_name, d.sku_num,
       d.split_total_amount, d.create_time AS detail_time, o.create_time AS order_time,
       o.user_id, o.province_id, o.total_amount
FROM first_inserts d JOIN first_inserts o ON d.order_id = o.row_id
WHERE d.source_table = 'order_detail' AND o.source_table = 'order_info'
  AND abs(epoch_ms(d.create_time) - epoch_ms(o.create_time)) <= 5000
)
