-- Per province: smallest non-null name, summed amount and orders, top 50 by amount.
province_top50 AS (
SELECT province_id, min(province_name) AS province_name,
       CAST(coalesce(sum(order_amount), 0) AS DECIMAL(18,2)) AS order_amount,
       CAST(coalesce(sum(order_count), 0) AS BIGINT) AS order_count
FROM province_stats GROUP BY province_id ORDER BY order_amount DESC, province_id ASC LIMIT 50
),
province_short AS (
SELECT *, CASE WHEN province_name IS NULL OR province_name = '' THEN '未知' ELSE
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    province_name, '省', ''), '市', ''), '壮族自治区', ''), '回族自治区', ''), '维吾尔自治区', ''), '自治区', ''), '特别行政区', '')
  END AS short_name
FROM province_top50
)
