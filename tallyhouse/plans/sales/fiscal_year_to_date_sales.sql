-- Each product's fiscal year so far.
WITH lines AS (SELECT * FROM invoice_lines WHERE sale_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT product_id, month_start,
       year(month_start + INTERVAL 3 MONTH)::INT AS fiscal_year,
       (sum(amount) FILTER (age BETWEEN 0 AND (month(month_start) + 2) % 12))::DECIMAL(28, 2) AS fiscal_ytd_sales
FROM aged
GROUP BY product_id, month_start
