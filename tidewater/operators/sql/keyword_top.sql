-- uses: keyword_groups
SELECT * FROM keyword_top50
