SELECT ip, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS page_views,
       count(DISTINCT url) AS distinct_pages, arg_min(url, step) AS entry_url,
       arg_max(url, step) AS exit_url
FROM (
  SELECT *, count(*) FILTER (pause_us > 1800000000) OVER (PARTITION BY ip ORDER BY step) AS visit
  FROM page_steps
)
GROUP BY ip, visit
