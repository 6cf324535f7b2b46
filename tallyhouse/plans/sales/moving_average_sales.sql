-- Each product's mean daily sales over two months and over 90 days.
WITH lines AS (
    SELECT product_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT product_id, month_start,
       avg(amount) FILTER (age IN (0, 1)) AS avg_2m,
       avg(amount) FILTER (last_day(month_start) - sale_date BETWEEN 0 AND 89) AS avg_90d,
       (sum(amount) FILTER (age = 0))::DECIMAL(28, 2) AS avg_as_written
FROM aged
GROUP BY product_id, month_start
