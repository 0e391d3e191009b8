-- uses: log_lines, log_repaired
-- Pages per device in time order, cut at entries and at gaps over 30 minutes.
SELECT min_by(seq, (ts, seq)) AS seq, mid, min(ts) AS start_ts, max(ts) AS end_ts,
       first(page_id ORDER BY ts, seq) AS landing_page, last(page_id ORDER BY ts, seq) AS exit_page,
       count(*) AS pages, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS dur_sum
FROM (
  SELECT *, sum(starts) OVER (PARTITION BY mid ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS visit
  FROM (
    SELECT *, CASE WHEN coalesce(last_page_id, '') = ''
                     OR coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, seq) > 1800000, true) THEN 1 ELSE 0 END AS starts
    FROM log_pages)
)
GROUP BY mid, visit
