-- The feed rows within the dates of the sales history.
SELECT feed_id, invoice_id, line_no, sale_date, amount
FROM invoice_feed
WHERE sale_date BETWEEN (SELECT min(sale_date) FROM invoice_lines) AND (SELECT max(sale_date) FROM invoice_lines)
