SELECT window_end_ms, section, row_number() OVER (part ORDER BY cnt DESC, url) AS row_num, url, cnt,
       (sum(cnt) OVER part)::BIGINT AS section_views
FROM (
  SELECT window_end_ms, url, cnt,
         if(starts_with(url, '/'), regexp_split_to_array(url, '[/?#]')[2], '') AS section
  FROM page_ranks
)
WINDOW part AS (PARTITION BY window_end_ms, section)
QUALIFY row_num <= 3
