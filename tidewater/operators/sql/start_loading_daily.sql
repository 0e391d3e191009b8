-- uses: log_lines
SELECT dt, entry, count(*) AS starts, coalesce(sum(loading_time), 0) AS loading_ms_sum,
       avg(loading_time) AS loading_ms_avg
FROM log_checked WHERE reason IS NULL AND has_start GROUP BY dt, entry
