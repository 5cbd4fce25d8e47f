SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id) AS row_num,
       item_id, count(*) AS cnt
FROM (SELECT DISTINCT window_end_ms, user_id, item_id, us FROM item_view_windows)
GROUP BY window_end_ms, item_id
QUALIFY row_num <= 5
