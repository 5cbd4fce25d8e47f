SELECT window_end_ms, row_num, url, cnt,
       window_end_ms > (SELECT max(ms) - 60000 FROM site) AS is_open
FROM page_ranks
WHERE row_num <= 3
