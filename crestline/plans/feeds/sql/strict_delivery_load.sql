SELECT feed, delivery, count(*) AS total_lines, count(reason) AS bad_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id,
       if(bad_lines = 0, 'loaded', 'failed') AS status,
       if(bad_lines = 0, total_lines, 0) AS stored_rows
FROM line_verdicts
GROUP BY feed, delivery
