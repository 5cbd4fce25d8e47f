SELECT user_id, item_id, ms AS cart_time_ms, decided_after
FROM (
  SELECT DISTINCT user_id, item_id, ms,
         (SELECT min(delivery) FROM (SELECT delivery, max(ms) AS latest_ms FROM shop GROUP BY ALL)
          WHERE latest_ms >= cart.ms + 3600000) AS decided_after
  FROM shop AS cart JOIN shop_clock USING (delivery)
  WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND (seen_ms IS NULL OR ms + 3600000 > seen_ms)
) AS cart
WHERE decided_after IS NOT NULL AND NOT EXISTS (
  FROM shop AS buy
  WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
    AND buy.ms BETWEEN cart.ms AND cart.ms + 3599999 AND buy.delivery <= cart.decided_after
)
