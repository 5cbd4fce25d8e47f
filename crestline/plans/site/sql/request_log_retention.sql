SELECT 'archive' AS tier, pane_ms AS time_ms, method, url, NULL::VARCHAR AS ip,
       NULL::VARCHAR AS user_id, NULL::INTEGER AS delivery, count(*) AS requests
FROM site WHERE ms < epoch_ms(TIMESTAMP '2024-03-06') GROUP BY pane_ms, method, url
UNION ALL
SELECT 'raw', ms, method, url, ip, user_id, delivery, 1
FROM site WHERE ms >= epoch_ms(TIMESTAMP '2024-03-06')
UNION ALL
SELECT 'raw', NULL, method, url, ip, user_id, delivery, 1
FROM access_events WHERE event_time IS NULL
