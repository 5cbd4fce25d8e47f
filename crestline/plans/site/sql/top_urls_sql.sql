SELECT window_start_ms, window_end_ms, row_num, url, cnt FROM logged_top_urls WHERE mode = 'batch'
