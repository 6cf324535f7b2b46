-- Each branch's monthly and fiscal year-to-date sales after the merge.
WITH changes AS (
    SELECT * EXCLUDE (feed_id, source_system, changed_at), NULL::VARCHAR AS memo, TIMESTAMP '2025-01-15' AS created_on
    FROM (SELECT DISTINCT * FROM invoice_feed)
    QUALIFY invoice_id IS NULL OR line_no IS NULL OR feed_id = max(feed_id) OVER (PARTITION BY invoice_id, line_no)
),
merged AS (
    SELECT * FROM invoice_lines ANTI JOIN changes USING (invoice_id, line_no)
    UNION ALL
    SELECT changes.*
    FROM invoice_lines lines JOIN changes USING (invoice_id, line_no)
    UNION ALL
    SELECT * FROM changes ANTI JOIN invoice_lines USING (invoice_id, line_no)
),
months AS (
    SELECT branch_id, date_trunc('month', sale_date)::DATE AS month_start,
           year(sale_date + INTERVAL 3 MONTH)::INT AS fiscal_year,
           count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS sales
    FROM merged
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(sales) OVER (PARTITION BY branch_id, fiscal_year ORDER BY month_start))::DECIMAL(28, 2) AS fiscal_ytd_sales
FROM months
