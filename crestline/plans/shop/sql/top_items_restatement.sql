WITH published AS (
  SELECT window_end_ms,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id) AS row_num,
         item_id AS published_item_id, count(*) AS published_cnt
  FROM item_view_windows
  WHERE seen_ms IS NULL OR window_end_ms > seen_ms
  GROUP BY window_end_ms, item_id
)
SELECT window_end_ms, row_num, item_id, cnt, published_item_id, published_cnt
FROM item_ranks LEFT JOIN published USING (window_end_ms, row_num)
WHERE row_num <= 5
  AND (item_id IS DISTINCT FROM published_item_id OR cnt IS DISTINCT FROM published_cnt)
