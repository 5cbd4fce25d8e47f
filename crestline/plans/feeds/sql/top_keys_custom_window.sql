WITH placed AS (
  SELECT user_id, us, (floor(us / 18000000000)::BIGINT - unnest(range(5))) * 18000000 AS start_ms
  FROM (SELECT user_id, epoch_us(ts) AS us FROM events WHERE user_id IS NOT NULL)
)
SELECT start_ms AS window_start_ms, start_ms + 86400000 AS window_end_ms,
       row_number() OVER (PARTITION BY start_ms ORDER BY count(*) DESC, user_id) AS row_num,
       user_id, count(*) AS cnt
FROM placed
WHERE us < (start_ms + 86400000) * 1000
GROUP BY start_ms, user_id
QUALIFY row_num <= 5
