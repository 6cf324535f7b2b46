-- Monthly stock, sales and days on hand by territory and category.
WITH entries AS (
    SELECT branch_id, product_id, sale_date AS day, amount FROM invoice_lines
    UNION ALL BY NAME
    SELECT branch_id, product_id, snapshot_date AS day, inventory_value FROM stock_snapshots
),
daily AS (
    SELECT territory, category, day, sum(amount) AS amount, sum(inventory_value) AS stock
    FROM entries
    LEFT JOIN branches USING (branch_id)
    LEFT JOIN products USING (product_id)
    WHERE day IS NOT NULL
    GROUP BY ALL
),
months AS (
    SELECT territory, category, last_day(day) AS month_end,
           sum(stock)::DECIMAL(28, 2) AS inventory_value, sum(amount)::DECIMAL(28, 2) AS sales
    FROM daily
    GROUP BY ALL
),
cover AS (
    SELECT months.*, any_value(inventory_value)::DOUBLE / nullif(avg(amount), 0) AS doh
    FROM months
    JOIN daily
      ON daily.territory IS NOT DISTINCT FROM months.territory AND daily.category IS NOT DISTINCT FROM months.category
     AND day BETWEEN month_end - 89 AND month_end
    GROUP BY ALL
)
SELECT cover.*, earlier.doh AS prior_doh
FROM cover
LEFT JOIN cover earlier
  ON earlier.territory IS NOT DISTINCT FROM cover.territory AND earlier.category IS NOT DISTINCT FROM cover.category
 AND earlier.month_end = last_day(cover.month_end - INTERVAL 1 YEAR)
