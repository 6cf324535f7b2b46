-- Each product's month and last twelve months.
WITH lines AS (SELECT * FROM invoice_lines WHERE sale_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT product_id, month_start,
       (sum(amount) FILTER (age = 0))::DECIMAL(28, 2) AS sales,
       (sum(amount) FILTER (age BETWEEN 0 AND 11))::DECIMAL(28, 2) AS sales_12m
FROM aged
GROUP BY product_id, month_start
