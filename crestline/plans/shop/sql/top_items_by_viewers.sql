SELECT window_end_ms, row_number() OVER chart AS row_num, item_id,
       count(DISTINCT user_id) AS viewers, count(*) AS cnt
FROM item_view_windows
WHERE user_id IS NOT NULL
GROUP BY window_end_ms, item_id
WINDOW chart AS (PARTITION BY window_end_ms ORDER BY count(DISTINCT user_id) DESC, item_id)
QUALIFY row_num <= 5
