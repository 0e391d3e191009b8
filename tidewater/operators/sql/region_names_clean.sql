-- Each distinct province name with the first occurrence of each suffix removed in turn.
SELECT province_name, CASE WHEN province_name IS NULL OR province_name = '' THEN '未知' ELSE
  regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    province_name, '省', ''), '市', ''), '壮族自治区', ''), '回族自治区', ''), '维吾尔自治区', ''), '自治区', ''), '特别行政区', '')
  END AS short_name
FROM (SELECT DISTINCT province_name FROM province_stats)
