-- uses: log_lines, log_repaired
-- New devices of each day that are active on it and on each later day.
SELECT first_day, day_no, devices, devices / first_value(devices) OVER (PARTITION BY first_day ORDER BY day_no) AS rate
FROM (
  SELECT first_day, CAST(dt - first_day AS INTEGER) AS day_no, count(DISTINCT mid) AS devices
  FROM log_repaired JOIN (SELECT mid, min(dt) AS first_day FROM log_repaired WHERE is_new = '1' GROUP BY mid) USING (mid)
  WHERE dt >= first_day
  GROUP BY ALL
)
