-- The merge keys that occur more than once.
SELECT invoice_id, line_no, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING copies > 1
