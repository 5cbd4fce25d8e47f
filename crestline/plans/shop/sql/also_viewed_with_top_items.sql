WITH leaders AS (
  SELECT day_ms, item_id FROM item_views GROUP BY day_ms, item_id
  QUALIFY row_number() OVER (PARTITION BY day_ms ORDER BY count(*) DESC, item_id) <= 5
),
seen AS (SELECT DISTINCT day_ms, user_id, item_id FROM item_views)
SELECT day_ms AS day_start_ms, item_id, row_number() OVER chart AS row_num, other_item_id,
       count(*) AS shared_viewers
FROM leaders
JOIN seen USING (day_ms, item_id)
JOIN (SELECT day_ms, user_id, item_id AS other_item_id FROM seen) USING (day_ms, user_id)
WHERE other_item_id <> item_id
GROUP BY day_ms, item_id, other_item_id
WINDOW chart AS (PARTITION BY day_ms, item_id ORDER BY count(*) DESC, other_item_id)
QUALIFY row_num <= 5
