-- uses: log_lines, log_repaired, change_lines
-- Order lines credited to the buyer's last view of the product up to the order.
SELECT CAST(order_time AS DATE) AS dt, source_type, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(split_total_amount), 0) AS DECIMAL(18,2)) AS amount
FROM (
  SELECT l.*, CASE WHEN v.seq IS NULL THEN 'no_view' ELSE v.source_type END AS source_type,
         row_number() OVER (PARTITION BY l.detail_id ORDER BY v.ts DESC NULLS LAST, v.seq DESC) AS nearest
  FROM wide_lines l LEFT JOIN (
    SELECT p.seq, p.ts, g.j->>'$.page.source_type' AS source_type,
           CASE WHEN regexp_full_match(p.item, '-?[0-9]+') THEN TRY_CAST(p.item AS BIGINT) END AS sku_id,
           CASE WHEN json_type(g.j, '$.common.uid') IN ('BIGINT', 'UBIGINT', 'VARCHAR') AND regexp_full_match(g.j->>'$.common.uid', '-?[0-9]+')
                THEN TRY_CAST(g.j->>'$.common.uid' AS BIGINT) END AS user_id
    FROM log_pages p JOIN log_lines g USING (seq)
    WHERE p.page_id = 'good_detail' AND p.item_type = 'sku_id'
  ) v ON v.user_id = l.user_id AND v.sku_id = l.sku_id AND v.ts <= epoch_ms(l.order_time)
)
WHERE nearest = 1
GROUP BY 1, 2
