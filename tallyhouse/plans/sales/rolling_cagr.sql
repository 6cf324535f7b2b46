-- Each product's two-year compound annual growth rate.
WITH lines AS (SELECT * FROM invoice_lines WHERE sale_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT product_id, month_start,
       (sum(amount) FILTER (age BETWEEN 0 AND 11))::DECIMAL(28, 2) AS sales_12m,
       (sum(amount) FILTER (age BETWEEN 24 AND 35))::DECIMAL(28, 2) AS base_12m,
       CASE WHEN coalesce(sales_12m, 0) = 0 OR coalesce(base_12m, 0) = 0 THEN -1
            WHEN sign(sales_12m) = sign(base_12m) THEN sqrt(sales_12m::DOUBLE / base_12m) - 1 END AS cagr
FROM aged
GROUP BY product_id, month_start
