SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY sum(n) DESC, category_id) AS row_num,
       category_id, sum(n)::BIGINT AS cnt, count(*) AS distinct_items,
       first(item_id ORDER BY n DESC, item_id) AS lead_item_id, max(n) AS lead_cnt
FROM (
  SELECT window_end_ms, category_id, item_id, count(*) AS n
  FROM item_view_windows WHERE category_id IS NOT NULL GROUP BY ALL
)
GROUP BY window_end_ms, category_id
QUALIFY row_num <= 5
