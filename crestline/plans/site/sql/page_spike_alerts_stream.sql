WITH spikes AS (
  SELECT now.url, now.window_end_ms, now.cnt, coalesce(earlier.cnt, 0) AS prev_cnt
  FROM page_ranks AS now
  LEFT JOIN page_ranks AS earlier
    ON earlier.url = now.url AND earlier.window_end_ms = now.window_end_ms - 600000
  WHERE now.cnt >= 5 AND now.cnt >= 3 * prev_cnt
)
SELECT spikes.*
FROM spikes
ANTI JOIN spikes AS earlier
  ON earlier.url = spikes.url AND earlier.window_end_ms = spikes.window_end_ms - 5000
