-- uses: log_lines, log_repaired
-- Candidates (pages opened from home), kept when the day differs from the
-- device's previous candidate in seq order.
SELECT seq, mid, dt, ts, page_id FROM (
  SELECT *, lag(dt) OVER (PARTITION BY mid ORDER BY seq) AS prev_dt
  FROM log_pages WHERE last_page_id = 'home'
) WHERE prev_dt IS NULL OR prev_dt <> dt
