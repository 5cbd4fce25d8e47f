SELECT window_end_ms, behavior, row_number() OVER chart AS row_num, item_id, count(*) AS cnt
FROM item_action_windows
GROUP BY window_end_ms, behavior, item_id
WINDOW chart AS (PARTITION BY window_end_ms, behavior ORDER BY count(*) DESC, item_id)
QUALIFY row_num <= 5
