WITH clock AS (
  SELECT delivery,
         max(max(ms)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
           AS seen_ms
  FROM site GROUP BY delivery
)
SELECT window_end_ms, views - dropped AS counted, dropped, dropped / views AS loss_share
FROM (
  SELECT window_end_ms, count(*) AS views,
         count(*) FILTER (window_end_ms <= seen_ms - 60000) AS dropped
  FROM page_view_windows JOIN clock USING (delivery)
  GROUP BY window_end_ms
)
WHERE dropped > 0
