-- Each account's first and last sale.
SELECT account_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
       (last_date - first_date)::INT AS days_between
FROM invoice_lines
GROUP BY account_id
