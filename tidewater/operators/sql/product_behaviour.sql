-- uses: product_groups
SELECT sku_id, sku_name, cart_ct, favor_ct, comment_ct FROM (
  SELECT * FROM product_amount10 ORDER BY order_amount DESC, sku_id ASC NULLS LAST, sku_name ASC NULLS LAST LIMIT 8)
