-- The scorecard of each account on 2024-08-15.
WITH totals AS (
    SELECT account_id,
           (sum(amount) FILTER (sale_date >= '2024-08-01'))::DECIMAL(28, 2) AS mtd_sales,
           (sum(amount) FILTER (sale_date >= '2024-05-16'))::DECIMAL(28, 2) AS sales_3m,
           (sum(amount) FILTER (sale_date >= '2023-08-16'))::DECIMAL(28, 2) AS sales_12m,
           (sum(amount) FILTER (sale_date >= '2024-07-01'))::DECIMAL(28, 2) AS qtd_sales,
           (sum(amount) FILTER (sale_date >= '2024-01-01'))::DECIMAL(28, 2) AS ytd_sales,
           (sum(amount) FILTER (sale_date >= '2023-10-01'))::DECIMAL(28, 2) AS fiscal_ytd_sales,
           sum(amount) FILTER (sale_date BETWEEN '2023-08-01' AND '2023-08-15') AS last_year,
           sum(amount) FILTER (sale_date BETWEEN '2024-07-01' AND '2024-07-31') AS last_month
    FROM invoice_lines
    WHERE sale_date <= '2024-08-15'
    GROUP BY account_id
)
SELECT * EXCLUDE (last_year, last_month),
       (coalesce(mtd_sales, 0) - last_year)::DOUBLE / nullif(last_year, 0) AS yoy_growth,
       (coalesce(mtd_sales, 0) - last_month)::DOUBLE / nullif(last_month, 0) AS mom_growth
FROM totals
