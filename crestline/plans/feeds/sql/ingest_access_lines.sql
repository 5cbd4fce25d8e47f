SELECT line_id, delivery, ip, user_id, ms AS event_time_ms, method, url FROM logged_site
