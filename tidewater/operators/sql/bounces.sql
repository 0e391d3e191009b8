-- uses: log_lines, log_repaired
-- Visit entries whose device's next page is missing, over 30 minutes later, or another entry.
SELECT seq, mid, ts, dt, page_id FROM (
  SELECT *, coalesce(last_page_id, '') = '' AS is_entry,
         lead(ts) OVER w AS next_ts,
         lead(coalesce(last_page_id, '') = '') OVER w AS next_entry,
         lead(seq) OVER w AS next_seq
  FROM log_pages WINDOW w AS (PARTITION BY mid ORDER BY ts, seq)
) WHERE is_entry AND (next_seq IS NULL OR next_ts - ts > 1800000 OR next_entry)
