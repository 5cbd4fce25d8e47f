SELECT line_id, delivery, user_id, item_id, category_id, behavior, ms AS event_time_ms,
       false AS repaired
FROM logged_shop
UNION ALL
SELECT line_id, delivery, numbers[1], numbers[2], numbers[3]::INTEGER, fields[4],
       seconds * 1000, true
FROM (
  SELECT line_id, delivery, fields,
         [if(regexp_full_match(f, ' *[+-]?[0-9]+ *'), try_cast(trim(f) AS BIGINT), NULL)
          FOR f IN fields] AS numbers,
         numbers[5] // if(regexp_full_match(fields[5], '[0-9]{13}'), 1000, 1) AS seconds
  FROM (
    SELECT *, string_split(replace(replace(line, ';', ','), '"', ''), ',') AS fields
    FROM behavior_verdicts WHERE reason IS NOT NULL
  )
)
WHERE numbers[1] IS NOT NULL AND numbers[2] IS NOT NULL
  AND try_cast(numbers[3] AS INTEGER) IS NOT NULL AND seconds BETWEEN 0 AND 9999999999
