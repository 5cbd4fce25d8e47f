-- Terms shared by the statements in the sql folders. Times are epoch milliseconds.
WITH
shop AS (
  SELECT *, (us - (us % 1000 + 1000) % 1000) // 1000 AS ms,
         ms - (ms % 300000 + 300000) % 300000 AS pane_ms,
         ms - (ms % 3600000 + 3600000) % 3600000 AS hour_ms,
         ms - (ms % 86400000 + 86400000) % 86400000 AS day_ms
  FROM (SELECT *, epoch_us(event_time) AS us FROM behavior_events WHERE event_time IS NOT NULL)
),
-- The latest time of all earlier deliveries.
shop_clock AS (
  SELECT delivery,
         max(max(ms)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
           AS seen_ms
  FROM shop GROUP BY delivery
),
item_views AS (
  SELECT * FROM shop JOIN shop_clock USING (delivery) WHERE behavior = 'pv' AND item_id IS NOT NULL
),
item_view_windows AS (
  SELECT *, pane_ms + unnest(range(1, 13)) * 300000 AS window_end_ms FROM item_views
),
item_action_windows AS (
  SELECT *, pane_ms + unnest(range(1, 13)) * 300000 AS window_end_ms
  FROM shop WHERE item_id IS NOT NULL AND behavior IN ('pv', 'cart', 'fav', 'buy')
),
item_ranks AS (
  SELECT window_end_ms,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, item_id) AS row_num,
         item_id, count(*) AS cnt
  FROM item_view_windows GROUP BY window_end_ms, item_id
),

site AS (
  SELECT *, (us - (us % 1000 + 1000) % 1000) // 1000 AS ms,
         ms - (ms % 5000 + 5000) % 5000 AS pane_ms,
         regexp_full_match(url, '(?s).+[.](css|js|png|ico|txt|jpg)') AS is_asset
  FROM (SELECT *, epoch_us(event_time) AS us FROM access_events WHERE event_time IS NOT NULL)
),
request_windows AS (SELECT *, pane_ms + unnest(range(1, 121)) * 5000 AS window_end_ms FROM site),
page_views AS (SELECT * FROM site WHERE method = 'GET' AND NOT is_asset),
page_view_windows AS (
  SELECT *, pane_ms + unnest(range(1, 121)) * 5000 AS window_end_ms FROM page_views
),
page_ranks AS (
  SELECT window_end_ms,
         row_number() OVER (PARTITION BY window_end_ms ORDER BY count(*) DESC, url) AS row_num,
         url, count(*) AS cnt
  FROM page_view_windows GROUP BY window_end_ms, url
),
page_steps AS (
  SELECT ip, us, ms, url, lag(url) OVER steps AS previous_url, us - lag(us) OVER steps AS pause_us,
         row_number() OVER steps AS step
  FROM page_views WHERE ip IS NOT NULL
  WINDOW steps AS (PARTITION BY ip ORDER BY us, url)
),
page_moves AS (
  SELECT previous_url AS url, url AS next_url, count(*) AS cnt
  FROM page_steps WHERE previous_url <> url AND pause_us <= 1800000000 GROUP BY ALL
),

behavior_verdicts AS (
  SELECT line_id, delivery, line, numbers[1] AS user_id, numbers[2] AS item_id,
         try_cast(numbers[3] AS INTEGER) AS category_id, fields[4] AS behavior,
         CASE WHEN numbers[5] BETWEEN 0 AND 9999999999 THEN numbers[5] END * 1000 AS ms,
         CASE WHEN len(fields) < 5 THEN 'too_few_fields'
              WHEN user_id IS NULL THEN 'bad_user'
              WHEN item_id IS NULL THEN 'bad_item'
              WHEN category_id IS NULL THEN 'bad_category'
              WHEN ms IS NULL THEN 'bad_time' END AS reason
  FROM (
    SELECT *, [if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), try_cast(trim(f) AS BIGINT), NULL)
               FOR f IN fields] AS numbers
    FROM (SELECT *, string_split(line, ',') AS fields FROM behavior_lines)
  )
),
logged_shop AS (SELECT * FROM behavior_verdicts WHERE reason IS NULL),
logged_shop_clock AS (
  SELECT delivery,
         max(max(ms)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
           AS seen_ms
  FROM logged_shop GROUP BY delivery
),
-- A batch counts all lines. A stream leaves a line out of the windows closed before it came.
logged_item_ranks AS (
  SELECT mode, window_end_ms,
         row_number() OVER (PARTITION BY mode, window_end_ms ORDER BY count(*) DESC, item_id)
           AS row_num,
         item_id, count(*) AS cnt
  FROM (
    SELECT *, unnest(if(window_end_ms <= seen_ms, ['batch'], ['batch', 'stream'])) AS mode
    FROM (
      SELECT item_id, seen_ms, ms - ms % 300000 + unnest(range(1, 13)) * 300000 AS window_end_ms
      FROM logged_shop JOIN logged_shop_clock USING (delivery) WHERE behavior = 'pv'
    )
  )
  GROUP BY mode, window_end_ms, item_id
),
item_reports AS (
  SELECT mode, window_end_ms,
         repeat('=', 36) || chr(10) || string_agg(
           'windowEnd=' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S.0')
           || ', itemId=' || item_id || ', count=' || cnt || chr(10), '' ORDER BY row_num) AS report
  FROM logged_item_ranks WHERE row_num <= 5 GROUP BY mode, window_end_ms
),

access_verdicts AS (
  SELECT line_id, delivery, line, fields[1] AS ip, fields[2] AS user_id, fields[5] AS stated_offset,
         fields[6] AS method, fields[7] AS url,
         CASE WHEN strftime(local_time, '%d/%m/%Y:%H:%M:%S') = fields[4] AND year(local_time) > 0
              THEN epoch_ms(local_time) - 8 * 3600000 END AS ms,
         method = 'GET' AND NOT regexp_full_match(url, '(?s).+[.](css|js|png|ico|txt|jpg)')
           AS is_page,
         CASE WHEN len(fields) < 7 THEN 'too_few_fields'
              WHEN ms IS NULL THEN 'bad_time'
              WHEN url = '' THEN 'empty_url' END AS reason
  FROM (
    SELECT *, string_split(line, ' ') AS fields,
           try_strptime(fields[4], '%d/%m/%Y:%H:%M:%S') AS local_time
    FROM access_lines
  )
),
logged_site AS (SELECT * FROM access_verdicts WHERE reason IS NULL),
logged_site_clock AS (
  SELECT delivery,
         max(max(ms)) OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
           AS seen_ms
  FROM logged_site GROUP BY delivery
),
logged_url_counts AS (
  SELECT mode, window_end_ms, url, count(*) AS requests, count(*) FILTER (is_page) AS views
  FROM (
    SELECT *, unnest(if(window_end_ms <= seen_ms - 60000, ['batch'], ['batch', 'stream'])) AS mode
    FROM (
      SELECT url, is_page, seen_ms,
             ms - (ms % 5000 + 5000) % 5000 + unnest(range(1, 121)) * 5000 AS window_end_ms
      FROM logged_site JOIN logged_site_clock USING (delivery)
    )
  )
  GROUP BY ALL
),
logged_top_urls AS (
  SELECT mode, window_end_ms - 600000 AS window_start_ms, window_end_ms,
         row_number() OVER (PARTITION BY mode, window_end_ms ORDER BY requests DESC, url)
           AS row_num,
         url, requests AS cnt
  FROM logged_url_counts QUALIFY row_num <= 5
),
page_reports AS (
  SELECT mode, window_end_ms,
         repeat('=', 38) || chr(10)
         || 'windowEnd = ' || strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S.0') || chr(10)
         || string_agg('url = ' || url || chr(10) || 'count = ' || views || chr(10), ''
                       ORDER BY views DESC, url) AS report
  FROM (
    SELECT * FROM logged_url_counts WHERE views > 0
    QUALIFY row_number() OVER (PARTITION BY mode, window_end_ms ORDER BY views DESC, url) <= 3
  )
  GROUP BY mode, window_end_ms
),

line_verdicts AS (
  SELECT 'behavior' AS feed, line_id, delivery, reason, line, ms FROM behavior_verdicts
  UNION ALL SELECT 'access', line_id, delivery, reason, line, ms FROM access_verdicts
)
