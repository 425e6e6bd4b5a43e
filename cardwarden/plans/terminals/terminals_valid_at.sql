SELECT * REPLACE (strftime(effective_to, '%Y-%m-%d %H:%M:%S') AS effective_to)
FROM terminal_history h
WHERE TIMESTAMP '2024-01-31 23:59:59' BETWEEN h.effective_from AND h.effective_to
