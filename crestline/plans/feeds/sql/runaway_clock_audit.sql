WITH times AS (
  SELECT 'behavior' AS feed, delivery, ms FROM shop
  UNION ALL SELECT 'access', delivery, ms FROM site
),
bulk AS (
  SELECT feed, delivery, list(ms ORDER BY ms)[(99 * count(*) + 99) // 100] AS bulk_ms,
         bulk_ms - (bulk_ms % 60000 + 60000) % 60000 + 60000 AS bulk_end_ms
  FROM times GROUP BY feed, delivery
)
SELECT feed, delivery, bulk_end_ms, max(ms) AS latest_ms, count(*) AS timed_events,
       count(*) FILTER (ms >= bulk_end_ms + 3600000) AS runaway_events
FROM times JOIN bulk USING (feed, delivery)
GROUP BY ALL
