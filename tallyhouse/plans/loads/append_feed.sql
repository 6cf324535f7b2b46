-- The sales table with the feed appended.
SELECT * FROM invoice_lines
UNION ALL
SELECT * EXCLUDE (feed_id, source_system, changed_at), NULL::VARCHAR AS memo, TIMESTAMP '2025-01-15' AS created_on
FROM invoice_feed
