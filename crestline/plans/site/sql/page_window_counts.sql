SELECT window_end_ms, url, count(*) AS cnt FROM page_view_windows GROUP BY ALL
