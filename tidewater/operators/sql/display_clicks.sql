-- uses: log_lines, log_repaired
-- Detail views credited to the latest display of the SKU to the device in the 30 minutes before.
WITH shown AS (
  SELECT mid, seq, ts, dt, i AS pos, d->>'$.display_type' AS display_type, TRY_CAST(d->>'$.item' AS BIGINT) AS sku_id
  FROM (SELECT *, json_extract(j, '$.displays[' || i || ']') AS d
        FROM (SELECT *, unnest(range(CAST(json_array_length(j, '$.displays') AS BIGINT))) AS i
              FROM log_pages WHERE json_type(j, '$.displays') = 'ARRAY'))
  WHERE d->>'$.item_type' = 'sku_id' AND regexp_full_match(d->>'$.item', '-?[0-9]+')
),
viewed AS (
  SELECT mid, seq, ts, TRY_CAST(item AS BIGINT) AS sku_id FROM log_pages
  WHERE page_id = 'good_detail' AND item_type = 'sku_id' AND regexp_full_match(item, '-?[0-9]+')
),
credited AS (
  SELECT v.seq AS view_seq, max_by({'seq': s.seq, 'pos': s.pos}, (s.ts, s.seq, s.pos)) AS by
  FROM viewed v JOIN shown s ON v.mid = s.mid AND v.sku_id = s.sku_id AND s.ts < v.ts AND v.ts - s.ts <= 1800000
  GROUP BY v.seq
)
SELECT dt, display_type, count(DISTINCT (s.seq, s.pos)) AS displays, count(view_seq) AS clicks,
       count(view_seq) / count(DISTINCT (s.seq, s.pos)) AS click_rate
FROM shown s LEFT JOIN credited c ON c.by.seq = s.seq AND c.by.pos = s.pos
WHERE s.sku_id IS NOT NULL
GROUP BY dt, display_type
