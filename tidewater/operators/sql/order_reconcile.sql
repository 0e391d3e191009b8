-- uses: change_lines
-- Every order beside the sums of its lines and payments, with the first thing that does not match.
WITH orders AS (
  SELECT row_id AS order_id, total_amount, create_time, TRY_CAST(data->>'$.original_total_amount' AS DECIMAL(18,2)) AS original
  FROM (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY seq DESC) AS age FROM typed_changes
        WHERE source_table = 'order_info' AND operate_type IN ('insert', 'update', 'delete') AND row_id IS NOT NULL)
  WHERE age = 1 AND operate_type <> 'delete'
),
lines AS (
  SELECT order_id, count(*) AS line_ct, sum(split_total_amount) AS amount
  FROM first_inserts WHERE source_table = 'order_detail' AND order_id IS NOT NULL GROUP BY order_id
),
paid AS (
  SELECT order_id, count(*) AS payment_ct, sum(total_amount) AS amount, max(create_time) AS last_time
  FROM first_inserts WHERE source_table = 'payment_info' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, coalesce(line_ct, 0) AS line_ct, coalesce(payment_ct, 0) AS payment_ct,
       CAST(coalesce(l.amount, 0) AS DECIMAL(18,2)) AS lines_amount, CAST(coalesce(p.amount, 0) AS DECIMAL(18,2)) AS paid_amount,
       o.total_amount,
       CASE WHEN o.order_id IS NULL THEN 'no_order'
            WHEN line_ct IS NULL THEN 'no_lines'
            WHEN coalesce(l.amount, 0) IS DISTINCT FROM original THEN 'lines_differ'
            WHEN payment_ct IS NULL THEN 'unpaid'
            WHEN coalesce(p.amount, 0) IS DISTINCT FROM o.total_amount THEN 'paid_differ'
            WHEN p.last_time > o.create_time + INTERVAL 30 MINUTE THEN 'paid_late'
            ELSE 'ok' END AS finding
FROM orders o FULL JOIN lines l USING (order_id) FULL JOIN paid p USING (order_id)
