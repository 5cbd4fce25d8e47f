SELECT window_end_ms, item_id, cnt FROM logged_item_ranks WHERE mode = 'batch'
