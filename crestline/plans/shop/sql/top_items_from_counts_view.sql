SELECT window_end_ms, row_num, item_id, cnt
FROM logged_item_ranks WHERE mode = 'batch' AND row_num <= 5
