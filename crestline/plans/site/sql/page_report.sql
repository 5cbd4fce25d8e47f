SELECT window_end_ms, report FROM page_reports WHERE mode = 'batch'
