-- uses: log_lines, log_repaired
SELECT dt, ch, count(DISTINCT mid) AS new_devices FROM log_repaired WHERE is_new = '1' GROUP BY dt, ch
