WITH listed AS (
  SELECT window_end_ms, item_id, row_num, prev_row_num
  FROM (SELECT window_end_ms, item_id, row_num FROM item_ranks WHERE row_num <= 5)
  FULL JOIN (
    SELECT window_end_ms + 300000 AS window_end_ms, item_id, row_num AS prev_row_num
    FROM item_ranks WHERE row_num <= 5
  ) USING (window_end_ms, item_id)
)
SELECT listed.*,
       CASE WHEN prev_row_num IS NULL THEN 'new'
            WHEN listed.row_num IS NULL THEN 'out'
            WHEN listed.row_num < prev_row_num THEN 'up'
            WHEN listed.row_num > prev_row_num THEN 'down'
            ELSE 'same' END AS move,
       coalesce(cnt, 0) AS cnt
FROM listed LEFT JOIN item_ranks USING (window_end_ms, item_id)
