-- uses: log_lines
SELECT dt, error_code, count(*) AS errors, count(DISTINCT mid) AS devices
FROM log_checked WHERE reason IS NULL AND has_err GROUP BY dt, error_code
