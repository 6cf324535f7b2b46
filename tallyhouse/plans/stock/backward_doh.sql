-- Each product's days on hand from its last 90 days.
WITH stock AS (
    SELECT product_id, last_day(snapshot_date) AS month_end, sum(inventory_value)::DECIMAL(28, 2) AS inventory_value
    FROM stock_snapshots
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT product_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
)
SELECT stock.product_id, month_end, inventory_value,
       avg(amount) AS avg_daily_sales,
       inventory_value::DOUBLE / nullif(avg_daily_sales, 0) AS doh,
       inventory_value::DOUBLE / nullif(sum(amount) FILTER (last_day(sale_date) = month_end), 0) * 365 / 12
           AS doh_as_written
FROM stock
LEFT JOIN daily
  ON daily.product_id IS NOT DISTINCT FROM stock.product_id AND sale_date BETWEEN month_end - 89 AND month_end
GROUP BY stock.product_id, month_end, inventory_value
