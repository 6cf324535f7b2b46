-- Each product's monthly totals.
SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start,
       count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS sales, max(created_on) AS last_loaded
FROM invoice_lines
WHERE sale_date IS NOT NULL
GROUP BY ALL
