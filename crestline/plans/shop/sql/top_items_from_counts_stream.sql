SELECT window_end_ms, row_num, item_id, cnt
FROM logged_item_ranks WHERE mode = 'stream' AND row_num <= 5
