-- The product months whose count or sum the merge changes.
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
)
SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start,
       count(*) FILTER (NOT is_new) AS old_lines,
       count(*) FILTER (is_new) AS new_lines,
       (sum(amount) FILTER (NOT is_new))::DECIMAL(28, 2) AS old_sales,
       (sum(amount) FILTER (is_new))::DECIMAL(28, 2) AS new_sales
FROM (SELECT *, false AS is_new FROM invoice_lines UNION ALL SELECT *, true FROM merged)
WHERE sale_date IS NOT NULL
GROUP BY ALL
HAVING old_lines != new_lines OR old_sales IS DISTINCT FROM new_sales
