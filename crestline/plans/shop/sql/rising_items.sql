SELECT window_end_ms,
       row_number() OVER (PARTITION BY window_end_ms ORDER BY gain DESC, item_id) AS row_num,
       item_id, cnt, prev_cnt, gain
FROM (
  SELECT now.window_end_ms, now.item_id, now.cnt, coalesce(earlier.cnt, 0) AS prev_cnt,
         now.cnt - prev_cnt AS gain
  FROM item_ranks AS now
  LEFT JOIN item_ranks AS earlier
    ON earlier.item_id = now.item_id AND earlier.window_end_ms = now.window_end_ms - 3600000
)
WHERE gain > 0
QUALIFY row_num <= 5
