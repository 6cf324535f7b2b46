-- Each product's days on hand from its last twelve months, grown by their yearly rate.
WITH stock AS (
    SELECT product_id, last_day(snapshot_date) AS month_end, sum(inventory_value)::DECIMAL(28, 2) AS inventory_value
    FROM stock_snapshots
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT product_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
aged AS (
    SELECT stock.*, amount, date_diff('month', sale_date, month_end) AS age
    FROM stock
    LEFT JOIN daily ON daily.product_id IS NOT DISTINCT FROM stock.product_id
)
SELECT product_id, month_end, inventory_value,
       (sum(amount) FILTER (age BETWEEN 0 AND 11))::DECIMAL(28, 2) AS sales_12m,
       inventory_value::DOUBLE * 365 / nullif(sales_12m, 0)
           / coalesce(sales_12m::DOUBLE / nullif(sum(amount) FILTER (age BETWEEN 12 AND 23), 0), 1) AS doh
FROM aged
GROUP BY product_id, month_end, inventory_value
