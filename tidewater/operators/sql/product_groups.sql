-- Per (sku_id, sku_name): every product measure summed with nulls as 0.
product_groups AS (
SELECT sku_id, sku_name,
       CAST(coalesce(sum(display_ct), 0) AS BIGINT) AS display_ct, CAST(coalesce(sum(click_ct), 0) AS BIGINT) AS click_ct,
       CAST(coalesce(sum(favor_ct), 0) AS BIGINT) AS favor_ct, CAST(coalesce(sum(cart_ct), 0) AS BIGINT) AS cart_ct,
       CAST(coalesce(sum(order_ct), 0) AS BIGINT) AS order_ct, CAST(coalesce(sum(paid_order_ct), 0) AS BIGINT) AS paid_order_ct,
       CAST(coalesce(sum(comment_ct), 0) AS BIGINT) AS comment_ct,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(18,2)) AS order_amount
FROM product_stats GROUP BY sku_id, sku_name
),
product_top20 AS (
SELECT * FROM product_groups
ORDER BY click_ct DESC, display_ct DESC, sku_id ASC NULLS LAST, sku_name ASC NULLS LAST LIMIT 20
),
product_amount10 AS (
SELECT * FROM product_top20 ORDER BY order_amount DESC, sku_id ASC NULLS LAST, sku_name ASC NULLS LAST LIMIT 10
)
