SELECT feed, reason, count(*) AS bad_lines, min(line_id) AS first_line_id
FROM line_verdicts
WHERE reason IS NOT NULL
GROUP BY feed, reason
