SELECT user_id, item_id, category_id, ms AS event_time_ms FROM item_views
