SELECT line_id, delivery, user_id, item_id, category_id, behavior, ms AS event_time_ms
FROM logged_shop
