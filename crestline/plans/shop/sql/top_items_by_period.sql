WITH dated AS (
  SELECT 'hour' AS grain, hour_ms AS period_start_ms, item_id FROM item_views
  UNION ALL SELECT 'day', day_ms, item_id FROM item_views
  UNION ALL SELECT 'week', epoch_ms(date_trunc('week', epoch_ms(day_ms))), item_id FROM item_views
)
SELECT grain, period_start_ms,
       row_number() OVER (period ORDER BY count(*) DESC, item_id) AS row_num,
       item_id, count(*) AS cnt, (sum(count(*)) OVER period)::BIGINT AS period_views
FROM dated
GROUP BY grain, period_start_ms, item_id
WINDOW period AS (PARTITION BY grain, period_start_ms)
QUALIFY row_num <= 5
