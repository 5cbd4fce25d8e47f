WITH kept AS (
  SELECT url, pane_ms FROM page_views
  QUALIFY ip IS NULL OR count(*) OVER (PARTITION BY ip, floor(ms / 60000)) <= 20
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, url) AS row_num,
       url, count(*) AS cnt
FROM (SELECT url, pane_ms + unnest(range(1, 121)) * 5000 AS window_end_ms FROM kept)
GROUP BY window_end_ms, url
QUALIFY row_num <= 3
