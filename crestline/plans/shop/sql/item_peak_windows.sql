SELECT item_id, (sum(cnt) // 12)::BIGINT AS views, max(cnt) AS peak_cnt,
       first(window_end_ms ORDER BY cnt DESC, window_end_ms) AS peak_end_ms,
       min(row_num) AS best_rank
FROM item_ranks
GROUP BY item_id
