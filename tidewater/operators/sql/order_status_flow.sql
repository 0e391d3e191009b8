-- uses: change_lines
-- Stays of orders in a status, by the day they start and the status that follows.
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS dt, status AS from_status, next_status AS to_status,
       count(*) AS stays, avg(next_ts - ts) AS avg_seconds
FROM (
  SELECT *, lead(status) OVER w AS next_status, lead(ts) OVER w AS next_ts
  FROM (
    SELECT *, lag(status) OVER (PARTITION BY row_id ORDER BY ts, seq) AS former
    FROM (
      SELECT row_id, data->>'$.order_status' AS status, CAST(j->>'$.ts' AS BIGINT) AS ts, min(seq) AS seq
      FROM typed_changes
      WHERE source_table = 'order_info' AND operate_type IN ('insert', 'update') AND row_id IS NOT NULL
        AND (json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT') OR (json_type(j, '$.ts') = 'VARCHAR' AND regexp_full_match(j->>'$.ts', '-?[0-9]+')))
      GROUP BY value, row_id, status, j->>'$.ts'
    ) WHERE status IS NOT NULL
  ) WHERE former IS DISTINCT FROM status
  WINDOW w AS (PARTITION BY row_id ORDER BY ts, seq)
)
GROUP BY 1, 2, 3
