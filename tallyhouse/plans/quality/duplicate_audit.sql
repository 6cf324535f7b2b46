-- How many rows of each table are exact repeats.
WITH copies(table_name, n) AS (
    SELECT 'invoice_lines', n FROM (SELECT *, count(*) AS n FROM invoice_lines GROUP BY ALL)
    UNION ALL SELECT 'invoice_feed', n FROM (SELECT *, count(*) AS n FROM invoice_feed GROUP BY ALL)
    UNION ALL SELECT 'stock_snapshots', n FROM (SELECT *, count(*) AS n FROM stock_snapshots GROUP BY ALL)
    UNION ALL SELECT 'products', n FROM (SELECT *, count(*) AS n FROM products GROUP BY ALL)
    UNION ALL SELECT 'branches', n FROM (SELECT *, count(*) AS n FROM branches GROUP BY ALL)
    UNION ALL SELECT 'slicer_picks', n FROM (SELECT *, count(*) AS n FROM slicer_picks GROUP BY ALL)
    UNION ALL SELECT 'budget_sheet', n FROM (SELECT *, count(*) AS n FROM budget_sheet GROUP BY ALL)
    UNION ALL SELECT 'tracks', n FROM (SELECT *, count(*) AS n FROM tracks GROUP BY ALL)
    UNION ALL SELECT 'gauge_readings', n FROM (SELECT *, count(*) AS n FROM gauge_readings GROUP BY ALL)
    UNION ALL SELECT 'landed_files', n FROM (SELECT *, count(*) AS n FROM landed_files GROUP BY ALL)
    UNION ALL SELECT 'api_calls', n FROM (SELECT *, count(*) AS n FROM api_calls GROUP BY ALL)
    UNION ALL SELECT 'api_responses', n FROM (SELECT *, count(*) AS n FROM api_responses GROUP BY ALL)
),
widths(table_name, column_count) AS (
    SELECT 'invoice_lines', count(*)::INT FROM (DESCRIBE invoice_lines)
    UNION ALL SELECT 'invoice_feed', count(*)::INT FROM (DESCRIBE invoice_feed)
    UNION ALL SELECT 'stock_snapshots', count(*)::INT FROM (DESCRIBE stock_snapshots)
    UNION ALL SELECT 'products', count(*)::INT FROM (DESCRIBE products)
    UNION ALL SELECT 'branches', count(*)::INT FROM (DESCRIBE branches)
    UNION ALL SELECT 'slicer_picks', count(*)::INT FROM (DESCRIBE slicer_picks)
    UNION ALL SELECT 'budget_sheet', count(*)::INT FROM (DESCRIBE budget_sheet)
    UNION ALL SELECT 'tracks', count(*)::INT FROM (DESCRIBE tracks)
    UNION ALL SELECT 'gauge_readings', count(*)::INT FROM (DESCRIBE gauge_readings)
    UNION ALL SELECT 'landed_files', count(*)::INT FROM (DESCRIBE landed_files)
    UNION ALL SELECT 'api_calls', count(*)::INT FROM (DESCRIBE api_calls)
    UNION ALL SELECT 'api_responses', count(*)::INT FROM (DESCRIBE api_responses)
)
SELECT table_name, column_count,
       coalesce(sum(n), 0)::BIGINT AS total_rows,
       count(n) AS distinct_rows,
       count(*) FILTER (n > 1) AS duplicated_rows,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM widths
LEFT JOIN copies USING (table_name)
GROUP BY ALL
