SELECT window_end_ms, row_num, url, cnt FROM page_ranks WHERE row_num <= 3
