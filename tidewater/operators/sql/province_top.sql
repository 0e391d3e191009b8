-- uses: province_groups
SELECT province_id, province_name, order_amount, order_count FROM province_top50
