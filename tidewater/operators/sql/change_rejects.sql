-- uses: change_lines
SELECT seq, reason, value FROM change_checked WHERE reason IS NOT NULL
