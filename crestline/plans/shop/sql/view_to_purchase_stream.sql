SELECT buy.user_id, buy.item_id, buy.ms AS buy_time_ms, count(seen.ms) AS views,
       max(seen.ms) AS last_view_ms
FROM (
  SELECT DISTINCT user_id, item_id, ms
  FROM shop WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
) AS buy
LEFT JOIN item_views AS seen
  ON seen.user_id = buy.user_id AND seen.item_id = buy.item_id
 AND seen.ms BETWEEN buy.ms - 3600000 AND buy.ms
GROUP BY ALL
