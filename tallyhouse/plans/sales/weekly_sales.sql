-- Each product's sales by Monday weeks that restart on January 1.
SELECT product_id,
       year(sale_date)::INT AS year,
       (date_diff('day', date_trunc('week', date_trunc('year', sale_date)), sale_date) // 7 + 1)::INT AS week_of_year,
       date_trunc('week', sale_date)::DATE AS week_start,
       date_trunc('week', sale_date)::DATE + 6 AS week_end,
       count(*) AS line_count,
       sum(amount)::DECIMAL(28, 2) AS sales
FROM invoice_lines
WHERE sale_date IS NOT NULL
GROUP BY ALL
