SELECT min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms, url,
       count(*) AS window_count, max(cnt) AS peak_cnt
FROM (
  SELECT *, window_end_ms // 5000
            - row_number() OVER (PARTITION BY url ORDER BY window_end_ms) AS spell
  FROM page_ranks WHERE row_num = 1
)
GROUP BY url, spell
