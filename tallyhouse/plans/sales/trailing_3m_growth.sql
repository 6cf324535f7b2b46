-- Each branch's last three months against the three before.
WITH lines AS (SELECT * FROM invoice_lines WHERE sale_date IS NOT NULL),
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM lines
),
aged AS (SELECT *, date_diff('month', sale_date, month_start) AS age FROM lines, months)
SELECT branch_id, month_start,
       (sum(amount) FILTER (age BETWEEN 0 AND 2))::DECIMAL(28, 2) AS sales_3m,
       (sum(amount) FILTER (age BETWEEN 3 AND 5))::DECIMAL(28, 2) AS prior_3m,
       (coalesce(sales_3m, 0) - prior_3m)::DOUBLE / nullif(prior_3m, 0) AS growth
FROM aged
GROUP BY branch_id, month_start
