WITH shifted AS (
  SELECT url,
         if(regexp_full_match(stated_offset, '[+-](0[0-9]|1[0-4])[0-5][0-9]'),
            stated_offset, '+0800') AS used,
         if(used[1] = '-', -1, 1) * (used[2:3]::INTEGER * 60 + used[4:5]::INTEGER) AS minutes_ahead,
         ms + (480 - minutes_ahead) * 60000 AS true_ms
  FROM logged_site WHERE is_page
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, url) AS row_num,
       url, count(*) AS cnt
FROM (
  SELECT url,
         true_ms - (true_ms % 5000 + 5000) % 5000 + unnest(range(1, 121)) * 5000 AS window_end_ms
  FROM shifted
)
GROUP BY window_end_ms, url
QUALIFY row_num <= 3
