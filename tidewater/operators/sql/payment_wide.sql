-- uses: change_lines
SELECT p.row_id AS payment_id, w.detail_id, w.order_id, w.sku_id, w.split_total_amount,
       p.data->>'$.payment_type' AS payment_type, p.create_time AS payment_time, w.order_time, w.province_id
FROM first_inserts p JOIN wide_lines w ON p.order_id = w.order_id
WHERE p.source_table = 'payment_info'
  AND epoch_ms(p.create_time) - epoch_ms(w.order_time) BETWEEN 0 AND 1800000
