-- uses: change_lines
-- The ten products most often in the same orders as each product.
SELECT sku_id, other_sku_id, CAST(rank AS INTEGER) AS rank, orders_both, orders_both / orders AS share
FROM (
  WITH held AS (
    SELECT DISTINCT order_id, sku_id FROM first_inserts
    WHERE source_table = 'order_detail' AND order_id IS NOT NULL AND sku_id IS NOT NULL
  )
  SELECT a.sku_id, b.sku_id AS other_sku_id, count(*) AS orders_both,
         row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id) AS rank,
         (SELECT count(*) FROM held h WHERE h.sku_id = a.sku_id) AS orders
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
  GROUP BY a.sku_id, b.sku_id
)
WHERE rank <= 10
