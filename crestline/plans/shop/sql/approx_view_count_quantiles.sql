SELECT window_end_ms, count(*) AS distinct_items,
       list(cnt ORDER BY cnt)[(50 * count(*) + 99) // 100] AS p50,
       list(cnt ORDER BY cnt)[(90 * count(*) + 99) // 100] AS p90,
       list(cnt ORDER BY cnt)[(99 * count(*) + 99) // 100] AS p99
FROM item_ranks
GROUP BY window_end_ms
