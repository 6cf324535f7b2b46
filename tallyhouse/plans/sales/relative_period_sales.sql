-- Each account's sales in the periods before 2025-01-15.
SELECT account_id,
       (sum(amount) FILTER (sale_date BETWEEN '2024-12-17' AND '2025-01-15'))::DECIMAL(28, 2) AS last_30_days,
       (sum(amount) FILTER (sale_date BETWEEN '2024-12-01' AND '2024-12-31'))::DECIMAL(28, 2) AS last_month,
       (sum(amount) FILTER (sale_date BETWEEN '2024-10-01' AND '2024-12-31'))::DECIMAL(28, 2) AS last_quarter,
       (sum(amount) FILTER (year(sale_date) = 2024))::DECIMAL(28, 2) AS last_year,
       (sum(amount) FILTER (year(sale_date) = 2023))::DECIMAL(28, 2) AS year_before_last
FROM invoice_lines
WHERE sale_date IS NOT NULL
GROUP BY account_id
