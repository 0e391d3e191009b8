-- uses: product_groups
SELECT sku_id, sku_name, display_ct, click_ct, favor_ct, cart_ct, order_ct, paid_order_ct FROM product_top20
