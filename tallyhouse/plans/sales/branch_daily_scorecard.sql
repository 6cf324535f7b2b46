-- The scorecard of every branch for every day.
WITH lines AS (
    SELECT branch_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), last_day(max(sale_date)), INTERVAL 1 DAY))::DATE
               AS date
    FROM lines
),
anchors AS MATERIALIZED (
    SELECT date,
           if(date = last_day(date), last_day(date - INTERVAL 3 MONTH), (date - INTERVAL 3 MONTH)::DATE) AS back_3m,
           if(date = last_day(date), last_day(date - INTERVAL 1 YEAR), (date - INTERVAL 1 YEAR)::DATE) AS back_12m,
           date_trunc('quarter', date)::DATE AS quarter_start,
           make_date(year(date), 1, 1) AS year_start,
           make_date(year(date) - (month(date) < 10)::INT, 10, 1) AS fiscal_start
    FROM days
)
SELECT branch_id, date,
       (sum(amount) FILTER (sale_date = date))::DECIMAL(28, 2) AS sales,
       (sum(amount) FILTER (sale_date BETWEEN back_3m + 1 AND date))::DECIMAL(28, 2) AS sales_3m,
       (sum(amount) FILTER (sale_date BETWEEN back_12m + 1 AND date))::DECIMAL(28, 2) AS sales_12m,
       (sum(amount) FILTER (sale_date BETWEEN quarter_start AND date))::DECIMAL(28, 2) AS qtd_sales,
       (sum(amount) FILTER (sale_date BETWEEN year_start AND date))::DECIMAL(28, 2) AS ytd_sales,
       (sum(amount) FILTER (sale_date BETWEEN fiscal_start AND date))::DECIMAL(28, 2) AS fiscal_ytd_sales,
       coalesce(sales, 0)::DOUBLE / nullif(sum(amount) FILTER (sale_date = back_12m), 0) - 1 AS yoy_growth
FROM lines, anchors
GROUP BY branch_id, date
