SELECT hour_end_ms,
       row_number() OVER (PARTITION BY hour_end_ms ORDER BY score DESC, item_id) AS row_num,
       item_id, score
FROM (
  SELECT hour_ms + (age + 1) * 3600000 AS hour_end_ms, item_id, sum(pow(0.5, age)) AS score
  FROM (SELECT hour_ms, item_id, unnest(range(24)) AS age FROM item_views)
  GROUP BY ALL
)
WHERE hour_end_ms IN (SELECT hour_ms + 3600000 FROM item_views)
QUALIFY row_num <= 5
