-- uses: change_lines
SELECT row_id AS id, user_id, province_id, data->>'$.order_status' AS order_status, total_amount,
       create_time, operate_time, operate_type = 'delete' AS deleted, seq AS last_seq
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) AS rn
  FROM typed_changes
  WHERE source_table = 'order_info' AND operate_type IN ('insert', 'update', 'delete') AND row_id IS NOT NULL
) WHERE rn = 1
