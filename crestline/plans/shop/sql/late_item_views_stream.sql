SELECT delivery, user_id, item_id, ms AS event_time_ms, seen_ms AS watermark_ms,
       len([i FOR i IN range(1, 13) IF pane_ms + i * 300000 <= seen_ms])::INTEGER AS missed_windows
FROM item_views
WHERE pane_ms + 300000 <= seen_ms
