SELECT item_id, min(window_end_ms) AS first_end_ms, max(window_end_ms) AS last_end_ms,
       count(*) AS window_count, min(row_num) AS best_rank, max(cnt) AS peak_cnt
FROM (
  SELECT *, window_end_ms // 300000
            - row_number() OVER (PARTITION BY item_id ORDER BY window_end_ms) AS spell
  FROM item_ranks WHERE row_num <= 5
)
GROUP BY item_id, spell
