-- uses: keyword_groups
SELECT * FROM keyword_top50 ORDER BY ct DESC, keyword ASC NULLS LAST, source ASC NULLS LAST LIMIT 10
