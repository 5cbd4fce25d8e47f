SELECT window_end_ms, count(*) AS requests,
       count(*) FILTER (method = 'GET' AND NOT is_asset) AS page_views,
       count(*) FILTER (method = 'GET' AND is_asset) AS asset_requests,
       count(*) FILTER (method IS DISTINCT FROM 'GET' OR url IS NULL) AS other_requests,
       count(DISTINCT ip) AS addresses
FROM request_windows
GROUP BY window_end_ms
