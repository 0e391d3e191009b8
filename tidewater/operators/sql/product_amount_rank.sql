-- uses: product_groups
SELECT sku_id, sku_name, click_ct, order_ct, order_amount FROM product_amount10
