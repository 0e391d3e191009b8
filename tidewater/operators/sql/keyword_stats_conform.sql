SELECT stt, edt, CASE WHEN keyword IS NULL OR keyword = '' THEN '未知关键词' ELSE keyword END AS keyword,
       CASE WHEN source IS NULL OR source = '' THEN 'unknown' ELSE source END AS source, coalesce(ct, 0) AS ct
FROM keyword_stats
