-- The days on hand of each product on November 30, 2024, by the latest count of each bin.
WITH stock AS (
    SELECT product_id, sum(inventory_value)::DECIMAL(28, 2) AS inventory_value
    FROM stock_snapshots counts
    WHERE snapshot_date = (
        SELECT max(snapshot_date) FROM stock_snapshots WHERE bin_id = counts.bin_id AND snapshot_date <= '2024-11-30'
    )
    GROUP BY ALL
),
daily AS (
    SELECT product_id, sale_date, sum(amount) AS amount
    FROM invoice_lines
    WHERE sale_date BETWEEN DATE '2024-11-30' - 89 AND '2024-11-30'
    GROUP BY ALL
)
SELECT stock.product_id, inventory_value,
       avg(amount) AS avg_daily_sales,
       inventory_value::DOUBLE / nullif(avg_daily_sales, 0) AS doh
FROM stock
LEFT JOIN daily ON daily.product_id IS NOT DISTINCT FROM stock.product_id
GROUP BY stock.product_id, inventory_value
