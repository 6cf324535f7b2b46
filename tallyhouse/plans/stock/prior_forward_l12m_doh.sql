-- Each product's twelve-month forward days on hand a year earlier.
WITH stock AS (
    SELECT product_id, last_day(snapshot_date) AS month_end, sum(inventory_value)::DECIMAL(28, 2) AS inventory_value
    FROM stock_snapshots
    WHERE snapshot_date IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT product_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
prior AS (
    SELECT stock.product_id, stock.month_end, last_day(stock.month_end - INTERVAL 1 YEAR) AS prior_end,
           earlier.inventory_value AS prior_inventory
    FROM stock
    LEFT JOIN stock earlier
      ON earlier.product_id IS NOT DISTINCT FROM stock.product_id
     AND earlier.month_end = last_day(stock.month_end - INTERVAL 1 YEAR)
),
aged AS (
    SELECT prior.*, amount, date_diff('month', sale_date, prior_end) AS age
    FROM prior
    LEFT JOIN daily ON daily.product_id IS NOT DISTINCT FROM prior.product_id
)
SELECT product_id, month_end, prior_inventory,
       (sum(amount) FILTER (age BETWEEN 0 AND 11))::DECIMAL(28, 2) AS prior_sales_12m,
       prior_inventory::DOUBLE * 365 / nullif(prior_sales_12m, 0)
           / coalesce(prior_sales_12m::DOUBLE / nullif(sum(amount) FILTER (age BETWEEN 12 AND 23), 0), 1) AS prior_doh
FROM aged
GROUP BY product_id, month_end, prior_inventory
