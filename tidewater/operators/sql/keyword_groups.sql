keyword_top50 AS (
SELECT keyword, source, CAST(coalesce(sum(ct), 0) AS BIGINT) AS ct FROM keyword_stats GROUP BY keyword, source
ORDER BY ct DESC, keyword ASC NULLS LAST, source ASC NULLS LAST LIMIT 50
)
