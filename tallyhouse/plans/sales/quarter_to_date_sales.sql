-- Each order type's day and calendar quarter so far.
WITH lines AS (
    SELECT order_type, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), last_day(max(sale_date)), INTERVAL 1 DAY))::DATE
               AS date
    FROM lines
)
SELECT order_type, date,
       (sum(amount) FILTER (sale_date = date))::DECIMAL(28, 2) AS sales,
       (sum(amount) FILTER (sale_date BETWEEN date_trunc('quarter', date) AND date))::DECIMAL(28, 2) AS qtd_sales
FROM lines, days
GROUP BY order_type, date
