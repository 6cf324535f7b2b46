-- The monthly scorecard of each product category.
WITH lines AS (SELECT * FROM invoice_lines LEFT JOIN products USING (product_id) WHERE sale_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT category, month_start,
       (sum(amount) FILTER (age = 0))::DECIMAL(28, 2) AS sales,
       (sum(amount) FILTER (age BETWEEN 0 AND 2))::DECIMAL(28, 2) AS sales_3m,
       (sum(amount) FILTER (age BETWEEN 0 AND 11))::DECIMAL(28, 2) AS sales_12m,
       (sum(amount) FILTER (age >= 0 AND sale_date >= date_trunc('quarter', month_start)))::DECIMAL(28, 2) AS qtd_sales,
       (sum(amount) FILTER (age >= 0 AND year(sale_date) = year(month_start)))::DECIMAL(28, 2) AS ytd_sales,
       (sum(amount) FILTER (age BETWEEN 0 AND (month(month_start) + 2) % 12))::DECIMAL(28, 2) AS fiscal_ytd_sales,
       (coalesce(sales, 0) - sum(amount) FILTER (age = 12))::DOUBLE / nullif(sum(amount) FILTER (age = 12), 0)
           AS yoy_growth
FROM aged
GROUP BY category, month_start
