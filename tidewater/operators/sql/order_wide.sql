-- uses: change_lines
SELECT * FROM wide_lines
