-- uses: log_lines
-- Invalid app-log lines with the first failing check.
SELECT seq, reason, value FROM log_checked WHERE reason IS NOT NULL
