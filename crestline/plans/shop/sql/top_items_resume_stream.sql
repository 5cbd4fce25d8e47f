WITH closed AS (
  SELECT window_end_ms, min(delivery) AS closed_after
  FROM (SELECT DISTINCT window_end_ms FROM item_view_windows)
  JOIN (SELECT delivery, max(ms) AS latest_ms FROM shop GROUP BY delivery)
    ON window_end_ms <= latest_ms - 3600000
  GROUP BY window_end_ms
)
SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id) AS row_num,
       item_id, count(*) AS cnt, closed_after
FROM item_view_windows JOIN closed USING (window_end_ms)
WHERE delivery <= closed_after
GROUP BY window_end_ms, item_id, closed_after
QUALIFY row_num <= 5
