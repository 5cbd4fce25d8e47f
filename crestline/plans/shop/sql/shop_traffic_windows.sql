SELECT window_end_ms, views, viewers, distinct_items, listed / views AS top_share
FROM (
  SELECT window_end_ms, count(*) AS views, count(DISTINCT user_id) AS viewers,
         count(DISTINCT item_id) AS distinct_items
  FROM item_view_windows GROUP BY ALL
)
JOIN (
  SELECT window_end_ms, sum(cnt) AS listed FROM item_ranks WHERE row_num <= 5 GROUP BY ALL
) USING (window_end_ms)
