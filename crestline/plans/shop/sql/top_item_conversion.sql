SELECT window_end_ms, row_num, item_id, cnt, carts, favs, buys, buys / cnt AS buy_rate
FROM item_ranks
JOIN (
  SELECT window_end_ms, item_id, count(*) FILTER (behavior = 'cart') AS carts,
         count(*) FILTER (behavior = 'fav') AS favs, count(*) FILTER (behavior = 'buy') AS buys
  FROM item_action_windows GROUP BY ALL
) USING (window_end_ms, item_id)
WHERE row_num <= 5
