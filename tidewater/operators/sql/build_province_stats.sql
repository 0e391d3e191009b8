-- uses: change_lines
SELECT to_timestamp(floor(epoch_ms(order_time) / 10000) * 10) AS stt,
       to_timestamp(floor(epoch_ms(order_time) / 10000) * 10 + 10) AS edt,
       w.province_id, p.name AS province_name,
       CAST(sum(split_total_amount) AS DECIMAL(18,2)) AS order_amount, count(DISTINCT order_id) AS order_count
FROM wide_lines w LEFT JOIN provinces p ON p.id = w.province_id
WHERE order_time IS NOT NULL
GROUP BY 1, 2, 3, 4
