-- Each account's month against the month before.
WITH lines AS (SELECT * FROM invoice_lines WHERE sale_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT account_id, month_start,
       (sum(amount) FILTER (age = 0))::DECIMAL(28, 2) AS sales,
       (sum(amount) FILTER (age = 1))::DECIMAL(28, 2) AS prior_sales,
       (coalesce(sales, 0) - prior_sales)::DOUBLE / nullif(prior_sales, 0) AS growth
FROM aged
GROUP BY account_id, month_start
