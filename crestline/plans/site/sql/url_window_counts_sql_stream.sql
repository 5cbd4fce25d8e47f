SELECT window_end_ms - 600000 AS window_start_ms, window_end_ms, url, requests AS cnt
FROM logged_url_counts WHERE mode = 'stream'
