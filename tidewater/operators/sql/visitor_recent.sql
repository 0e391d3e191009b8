SELECT stt, edt, vc, ch, ar, is_new,
       CAST(coalesce(sum(pv_ct), 0) AS BIGINT) AS pv, CAST(coalesce(sum(uv_ct), 0) AS BIGINT) AS uv,
       CAST(coalesce(sum(sv_ct), 0) AS BIGINT) AS sv, CAST(coalesce(sum(uj_ct), 0) AS BIGINT) AS uj,
       CAST(coalesce(sum(dur_sum), 0) AS BIGINT) AS dur_sum
FROM visitor_stats GROUP BY stt, edt, vc, ch, ar, is_new
ORDER BY stt DESC, edt ASC NULLS LAST, vc ASC NULLS LAST, ch ASC NULLS LAST, ar ASC NULLS LAST, is_new ASC NULLS LAST
LIMIT 50
