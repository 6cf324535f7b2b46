-- The rows that the sales history holds more than once.
SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL HAVING copies > 1
