-- The sales table after merging the lines that came in a single version.
WITH changes AS (
    SELECT * EXCLUDE (feed_id, source_system, changed_at), NULL::VARCHAR AS memo, TIMESTAMP '2025-01-15' AS created_on
    FROM (SELECT DISTINCT * FROM invoice_feed)
    QUALIFY invoice_id IS NULL OR line_no IS NULL OR count(*) OVER (PARTITION BY invoice_id, line_no) = 1
),
merged AS (
    SELECT * FROM invoice_lines ANTI JOIN changes USING (invoice_id, line_no)
    UNION ALL
    SELECT changes.*
    FROM invoice_lines lines JOIN changes USING (invoice_id, line_no)
    UNION ALL
    SELECT * FROM changes ANTI JOIN invoice_lines USING (invoice_id, line_no)
)
SELECT * FROM merged
