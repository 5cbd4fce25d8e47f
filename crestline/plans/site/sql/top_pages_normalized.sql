WITH paths AS (
  SELECT pane_ms, url,
         translate(regexp_extract(url, '^[^?#]*'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
         coalesce(nullif(rtrim(lowered, '/'), ''), '/') AS path
  FROM site WHERE method = 'GET' AND url IS NOT NULL
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, path) AS row_num,
       path, count(*) AS cnt, count(DISTINCT url) AS spellings
FROM (
  SELECT path, url, pane_ms + unnest(range(1, 121)) * 5000 AS window_end_ms
  FROM paths WHERE NOT regexp_full_match(path, '(?s).+[.](css|js|png|ico|txt|jpg)')
)
GROUP BY window_end_ms, path
QUALIFY row_num <= 3
