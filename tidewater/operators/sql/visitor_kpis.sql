SELECT *, CASE WHEN sv = 0 THEN 0.0 ELSE dur_sum / sv END AS avg_dur_ms,
          CASE WHEN sv = 0 THEN 0.0 ELSE uj / sv END AS bounce_rate
FROM (
  SELECT CAST(coalesce(sum(pv_ct), 0) AS BIGINT) AS pv, CAST(coalesce(sum(uv_ct), 0) AS BIGINT) AS uv,
         CAST(coalesce(sum(sv_ct), 0) AS BIGINT) AS sv, CAST(coalesce(sum(uj_ct), 0) AS BIGINT) AS uj,
         CAST(coalesce(sum(dur_sum), 0) AS BIGINT) AS dur_sum
  FROM visitor_stats)
