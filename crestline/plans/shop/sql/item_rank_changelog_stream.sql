WITH rankings AS (
  SELECT as_of, window_end_ms, row_number() OVER chart AS row_num, item_id, count(*) AS cnt
  FROM item_view_windows JOIN (SELECT DISTINCT delivery AS as_of FROM shop) ON delivery <= as_of
  GROUP BY as_of, window_end_ms, item_id
  WINDOW chart AS (PARTITION BY as_of, window_end_ms ORDER BY count(*) DESC, item_id)
  QUALIFY row_num <= 5
),
steps AS (
  SELECT *, lag(item_id) OVER place AS old_item_id, lag(cnt) OVER place AS old_cnt
  FROM rankings WINDOW place AS (PARTITION BY window_end_ms, row_num ORDER BY as_of)
),
revised AS (SELECT * FROM steps WHERE item_id <> old_item_id OR cnt <> old_cnt)
SELECT as_of AS delivery, window_end_ms, row_num, '+I' AS op, item_id, cnt
FROM steps WHERE old_cnt IS NULL
UNION ALL SELECT as_of, window_end_ms, row_num, '-U', old_item_id, old_cnt FROM revised
UNION ALL SELECT as_of, window_end_ms, row_num, '+U', item_id, cnt FROM revised
