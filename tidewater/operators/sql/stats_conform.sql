SELECT stt, edt, sku_id, CASE WHEN sku_name IS NULL OR sku_name = '' THEN '未知商品' ELSE sku_name END AS sku_name,
       coalesce(display_ct, 0) AS display_ct, coalesce(click_ct, 0) AS click_ct, coalesce(favor_ct, 0) AS favor_ct,
       coalesce(cart_ct, 0) AS cart_ct, coalesce(order_ct, 0) AS order_ct, coalesce(paid_order_ct, 0) AS paid_order_ct,
       coalesce(comment_ct, 0) AS comment_ct, coalesce(order_amount, 0) AS order_amount
FROM product_stats
