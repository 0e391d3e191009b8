-- uses: change_lines
SELECT CAST(create_time AS DATE) AS dt, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(18,2)) AS gmv
FROM (
  SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) AS rn
  FROM typed_changes
  WHERE source_table = 'order_info' AND operate_type IN ('insert', 'update', 'delete') AND row_id IS NOT NULL
) WHERE rn = 1 AND operate_type <> 'delete'
GROUP BY 1
