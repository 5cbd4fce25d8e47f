SELECT ip, user_id, ms AS event_time_ms, url FROM page_views
