-- The widened sales table with the feed rows that fit it.
SELECT *, NULL::VARCHAR AS review_note, NULL::VARCHAR AS source_system, NULL::VARCHAR AS approved_by
FROM invoice_lines
UNION ALL BY NAME
SELECT * EXCLUDE (feed_id, changed_at), TIMESTAMP '2025-01-15' AS created_on
FROM invoice_feed
WHERE source_system IS NULL OR length(source_system) <= 50
