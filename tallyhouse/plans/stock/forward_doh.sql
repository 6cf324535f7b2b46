-- Each branch's days on hand from a year of daily sales, each grown by its own two-year rate.
WITH stock AS (
    SELECT branch_id, last_day(snapshot_date) AS month_end, sum(inventory_value)::DECIMAL(28, 2) AS inventory_value
    FROM stock_snapshots
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT branch_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), last_day(max(sale_date)), INTERVAL 1 DAY))::DATE
               AS d
    FROM daily
),
windows AS (
    SELECT branch_id, d,
           CASE WHEN d = last_day(d) THEN last_day(d - INTERVAL 12 MONTH) ELSE (d - INTERVAL 12 MONTH)::DATE END AS d12,
           CASE WHEN d = last_day(d) THEN last_day(d - INTERVAL 24 MONTH) ELSE (d - INTERVAL 24 MONTH)::DATE END AS d24,
           CASE WHEN d24 = last_day(d24) THEN last_day(d24 - INTERVAL 12 MONTH)
                ELSE (d24 - INTERVAL 12 MONTH)::DATE END AS d36
    FROM days, (SELECT DISTINCT branch_id FROM stock)
),
grown AS (
    SELECT windows.branch_id, d,
           sum(amount) FILTER (sale_date = d) AS sales,
           (sum(amount) FILTER (sale_date > d12))::DOUBLE / nullif(sum(amount) FILTER (sale_date <= d24), 0) AS overall,
           CASE WHEN overall IS NULL THEN 0 WHEN overall >= 0 THEN sqrt(overall) END AS factor
    FROM windows
    LEFT JOIN daily ON daily.branch_id IS NOT DISTINCT FROM windows.branch_id AND sale_date > d36 AND sale_date <= d
    GROUP BY windows.branch_id, d
)
SELECT stock.branch_id, month_end, inventory_value,
       inventory_value::DOUBLE / nullif(avg(sales * factor), 0) AS doh,
       inventory_value::DOUBLE / nullif(sum(sales) FILTER (last_day(d) = month_end) * avg(factor) * 12 / 365, 0)
           AS doh_as_written
FROM stock
LEFT JOIN grown
  ON grown.branch_id IS NOT DISTINCT FROM stock.branch_id AND date_diff('month', d, month_end) BETWEEN 0 AND 11
GROUP BY stock.branch_id, month_end, inventory_value
