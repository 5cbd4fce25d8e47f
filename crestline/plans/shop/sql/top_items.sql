SELECT window_end_ms, row_num, item_id, cnt FROM item_ranks WHERE row_num <= 5
