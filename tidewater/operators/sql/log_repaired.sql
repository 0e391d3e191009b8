-- Valid app-log records with is_new repaired: per mid in seq order, the date of
-- the first record claiming '1' is remembered and later '1's on other dates
-- become '0' (the keyed-state reading, as a running window).
log_repaired AS (
SELECT * REPLACE (
  CASE WHEN is_new = '1' AND first_new_dt IS NOT NULL AND first_new_dt <> dt THEN '0' ELSE is_new END AS is_new)
FROM (
  SELECT *, first_value(CASE WHEN is_new = '1' THEN dt END IGNORE NULLS)
              OVER (PARTITION BY mid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_new_dt
  FROM log_checked WHERE reason IS NULL
)
),
log_pages AS (
SELECT * FROM log_repaired WHERE has_page AND NOT has_start
)
