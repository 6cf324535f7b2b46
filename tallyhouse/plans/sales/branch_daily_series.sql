-- Each branch's sales on every day of its own trading life.
WITH days AS (
    SELECT branch_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS date
    FROM invoice_lines
    GROUP BY branch_id
)
SELECT days.*, count(sale_date) AS line_count, sum(amount)::DECIMAL(28, 2) AS sales
FROM days
LEFT JOIN invoice_lines lines ON lines.branch_id IS NOT DISTINCT FROM days.branch_id AND sale_date = date
GROUP BY ALL
