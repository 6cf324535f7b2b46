-- Each product's backward days on hand a year earlier.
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
days AS (SELECT *, unnest(generate_series(prior_end - 89, prior_end, INTERVAL 1 DAY))::DATE AS day FROM prior)
SELECT days.product_id, month_end, prior_inventory,
       prior_inventory::DOUBLE / nullif(avg(daily.amount), 0) AS prior_doh,
       avg(earlier.amount) AS avg_as_written
FROM days
LEFT JOIN daily ON daily.product_id IS NOT DISTINCT FROM days.product_id AND daily.sale_date = day
LEFT JOIN daily earlier
  ON earlier.product_id IS NOT DISTINCT FROM days.product_id AND earlier.sale_date = (day - INTERVAL 1 YEAR)::DATE
GROUP BY days.product_id, month_end, prior_inventory
