-- uses: keyword_groups
SELECT source, ct, CASE WHEN sum(ct) OVER () = 0 THEN 0.0 ELSE ct / sum(ct) OVER () END AS share
FROM (SELECT CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS source,
             CAST(sum(ct) AS BIGINT) AS ct FROM keyword_top50 GROUP BY 1)
