-- uses: province_groups
SELECT province_id, short_name AS province_name, order_amount, order_count
FROM province_short ORDER BY order_amount DESC, province_id ASC LIMIT 10
