SELECT stt, edt, sku_id, sku_name,
       CAST(coalesce(sum(display_ct), 0) AS BIGINT) AS display_ct, CAST(coalesce(sum(click_ct), 0) AS BIGINT) AS click_ct,
       CAST(coalesce(sum(favor_ct), 0) AS BIGINT) AS favor_ct, CAST(coalesce(sum(cart_ct), 0) AS BIGINT) AS cart_ct,
       CAST(coalesce(sum(order_ct), 0) AS BIGINT) AS order_ct, CAST(coalesce(sum(paid_order_ct), 0) AS BIGINT) AS paid_order_ct,
       CAST(coalesce(sum(comment_ct), 0) AS BIGINT) AS comment_ct
FROM product_stats GROUP BY stt, edt, sku_id, sku_name
ORDER BY stt DESC, edt ASC NULLS LAST, sku_id ASC NULLS LAST, sku_name ASC NULLS LAST
LIMIT 50
