SELECT url, row_number() OVER (page ORDER BY cnt DESC, next_url) AS row_num, next_url, cnt,
       cnt / sum(cnt) OVER page AS share
FROM page_moves
WINDOW page AS (PARTITION BY url)
QUALIFY row_num <= 3
