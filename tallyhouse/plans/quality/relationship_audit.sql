-- How the keys of each fact fare in its dimensions.
WITH facts AS (
    SELECT 'invoice_lines' AS fact_table, product_id, branch_id, sale_date, date_key FROM invoice_lines
    UNION ALL BY NAME
    SELECT 'invoice_feed' AS fact_table, product_id, branch_id, sale_date, date_key FROM invoice_feed
    UNION ALL BY NAME
    SELECT 'stock_snapshots' AS fact_table, product_id, branch_id, snapshot_date FROM stock_snapshots
    UNION ALL BY NAME
    SELECT 'gauge_readings' AS fact_table, product_id FROM gauge_readings
),
used AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM facts)
    UNPIVOT INCLUDE NULLS (key FOR fact_column IN (product_id, branch_id, sale_date, date_key, snapshot_date))
),
days AS (SELECT unnest(generate_series(DATE '2009-01-01', DATE '2049-12-31', INTERVAL 1 DAY))::DATE AS day),
listed(fact_column, key) AS (
    SELECT 'product_id', product_id::VARCHAR FROM products
    UNION ALL SELECT 'branch_id', branch_id::VARCHAR FROM branches
    UNION ALL SELECT unnest(['sale_date', 'snapshot_date']), day::VARCHAR FROM days
    UNION ALL SELECT 'date_key', strftime(day, '%Y%m%d') FROM days
),
orphans AS (FROM used ANTI JOIN listed USING (fact_column, key) WHERE key IS NOT NULL),
relationships(fact, name) AS (
    SELECT 'invoice_lines', unnest(['product_id', 'branch_id', 'sale_date', 'date_key'])
    UNION ALL SELECT 'invoice_feed', unnest(['product_id', 'branch_id', 'sale_date', 'date_key'])
    UNION ALL SELECT 'stock_snapshots', unnest(['product_id', 'branch_id', 'snapshot_date'])
    UNION ALL SELECT 'gauge_readings', 'product_id'
),
counts AS (
    SELECT fact, name,
           (SELECT [count(*), count(key), count(DISTINCT key)] FROM used WHERE fact_table = fact AND fact_column = name) AS n,
           (SELECT [count(*), count(DISTINCT key)] FROM orphans WHERE fact_table = fact AND fact_column = name) AS lost,
           (SELECT count(*) FROM listed WHERE fact_column = name) AS listed_keys
    FROM relationships
)
SELECT fact AS fact_table, name AS fact_column,
       CASE name WHEN 'product_id' THEN 'products' WHEN 'branch_id' THEN 'branches' ELSE 'calendar' END AS dimension,
       n[1] AS row_count, n[1] - n[2] AS null_rows, n[2] - lost[1] AS matched_rows, lost[1] AS orphan_rows,
       lost[2] AS orphan_keys, listed_keys - (n[3] - lost[2]) AS unused_keys
FROM counts
