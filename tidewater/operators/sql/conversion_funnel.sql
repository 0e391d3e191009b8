-- uses: log_lines, log_repaired
-- Device-days reaching good_detail, then cart, trade and payment at or after the previous step.
SELECT dt, step_no, page_id, devices,
       CASE WHEN step_no = 1 THEN 1.0
            WHEN lag(devices) OVER (PARTITION BY dt ORDER BY step_no) = 0 THEN 0.0
            ELSE devices / lag(devices) OVER (PARTITION BY dt ORDER BY step_no) END AS rate
FROM (
  WITH s1 AS (SELECT mid, dt, min(ts) AS t FROM log_pages WHERE page_id = 'good_detail' GROUP BY mid, dt),
  s2 AS (SELECT p.mid, p.dt, min(p.ts) AS t FROM log_pages p JOIN s1 USING (mid, dt) WHERE p.page_id = 'cart' AND p.ts >= s1.t GROUP BY p.mid, p.dt),
  s3 AS (SELECT p.mid, p.dt, min(p.ts) AS t FROM log_pages p JOIN s2 USING (mid, dt) WHERE p.page_id = 'trade' AND p.ts >= s2.t GROUP BY p.mid, p.dt),
  s4 AS (SELECT p.mid, p.dt, min(p.ts) AS t FROM log_pages p JOIN s3 USING (mid, dt) WHERE p.page_id = 'payment' AND p.ts >= s3.t GROUP BY p.mid, p.dt),
  days AS (SELECT DISTINCT dt FROM s1)
  SELECT d.dt, x.step_no, x.page_id,
         CASE x.step_no WHEN 1 THEN (SELECT count(*) FROM s1 WHERE s1.dt = d.dt)
                        WHEN 2 THEN (SELECT count(*) FROM s2 WHERE s2.dt = d.dt)
                        WHEN 3 THEN (SELECT count(*) FROM s3 WHERE s3.dt = d.dt)
                        ELSE (SELECT count(*) FROM s4 WHERE s4.dt = d.dt) END AS devices
  FROM days d CROSS JOIN (VALUES (1, 'good_detail'), (2, 'cart'), (3, 'trade'), (4, 'payment')) AS x(step_no, page_id)
)
