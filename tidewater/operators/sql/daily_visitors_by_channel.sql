-- uses: log_lines, log_repaired
SELECT dt, ch, count(DISTINCT mid) AS devices FROM log_pages WHERE last_page_id = 'home' GROUP BY dt, ch
