SELECT window_end_ms, item_id, count(*) AS cnt, min(delivery) AS first_delivery,
       max(delivery) AS last_delivery
FROM item_view_windows
GROUP BY ALL
