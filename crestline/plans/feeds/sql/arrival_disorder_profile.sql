WITH delays AS (SELECT [0, 5, 60, 3600] AS choices),
arrivals AS (
  SELECT ms, ms - (ms % 5000 + 5000) % 5000 AS pane_ms,
         max(ms) OVER (ORDER BY line_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS seen_ms
  FROM logged_site
),
outcomes AS (
  SELECT delay_seconds, ms, ms < seen_ms - delay_seconds * 1000 AS is_late,
         len([i FOR i IN range(1, 121) IF pane_ms + i * 5000 <= seen_ms - delay_seconds * 1000])
           AS missed
  FROM (SELECT *, unnest((SELECT choices FROM delays)) AS delay_seconds FROM arrivals)
)
SELECT delay_seconds, count(ms) AS good_lines, count(*) FILTER (is_late) AS late_lines,
       count(*) FILTER (missed BETWEEN 1 AND 119) AS partly_lost,
       count(*) FILTER (missed = 120) AS wholly_lost
FROM (SELECT unnest(choices) AS delay_seconds FROM delays)
LEFT JOIN outcomes USING (delay_seconds)
GROUP BY delay_seconds
