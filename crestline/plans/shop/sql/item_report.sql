SELECT window_end_ms, report FROM item_reports WHERE mode = 'batch'
