SELECT window_end_ms, row_number() OVER (whole ORDER BY count(*) DESC, ip) AS row_num, ip,
       count(*) AS cnt, count(DISTINCT url) AS distinct_urls,
       count(*) / sum(count(*)) OVER whole AS share
FROM request_windows
WHERE ip IS NOT NULL
GROUP BY window_end_ms, ip
WINDOW whole AS (PARTITION BY window_end_ms)
QUALIFY row_num <= 5
