SELECT feed, line_id, delivery, reason, line FROM line_verdicts WHERE reason IS NOT NULL
