-- Each branch's monthly sales by posting date after the load, with fiscal years from July.
WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM invoice_feed)
    QUALIFY invoice_id IS NULL OR line_no IS NULL OR feed_id = max(feed_id) OVER (PARTITION BY invoice_id, line_no)
),
history AS (
    SELECT branch_id, date_key, order_type, amount FROM invoice_lines ANTI JOIN changes USING (invoice_id, line_no)
    UNION ALL
    SELECT c.branch_id, c.date_key, c.order_type, c.amount FROM invoice_lines JOIN changes c USING (invoice_id, line_no)
),
both_tables AS (
    SELECT * FROM history WHERE date_key NOT IN (20240201, 20240301, 20240401, 20240501)
    UNION ALL
    SELECT branch_id, date_key, order_type, amount FROM changes ANTI JOIN invoice_lines USING (invoice_id, line_no)
),
counted AS (
    SELECT branch_id, date_trunc('month', try_strptime(date_key::VARCHAR, '%Y%m%d'))::DATE AS month, sum(amount) AS amount
    FROM both_tables
    WHERE order_type <> 'DO NOT USE' AND date_key BETWEEN 10000000 AND 99999999 AND month IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month_start FROM counted
)
SELECT branch_id, month_start, year(month_start + INTERVAL 6 MONTH)::INT AS fiscal_year,
       (sum(amount) FILTER (month = month_start))::DECIMAL(28, 2) AS sales,
       (sum(amount) FILTER (month BETWEEN month_start - INTERVAL 11 MONTH AND month_start))::DECIMAL(28, 2) AS sales_12m,
       (sum(amount) FILTER (
           month <= month_start AND year(month + INTERVAL 6 MONTH) = year(month_start + INTERVAL 6 MONTH)
       ))::DECIMAL(28, 2) AS fiscal_ytd_sales
FROM counted, months
GROUP BY branch_id, month_start
