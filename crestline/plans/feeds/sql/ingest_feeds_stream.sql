SELECT feed, delivery, ms - (ms % 3600000 + 3600000) % 3600000 AS hour_start_ms,
       count(*) AS stored_rows, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM line_verdicts
WHERE reason IS NULL
GROUP BY ALL
