SELECT window_end_ms, category_id, row_number() OVER chart AS row_num, item_id, count(*) AS cnt
FROM item_view_windows
WHERE category_id IS NOT NULL
GROUP BY window_end_ms, category_id, item_id
WINDOW chart AS (PARTITION BY window_end_ms, category_id ORDER BY count(*) DESC, item_id)
QUALIFY row_num <= 5
