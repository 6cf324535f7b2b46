-- Each order type's month beside its branch's online sales.
WITH totals AS (
    SELECT branch_id, date_trunc('month', sale_date)::DATE AS month_start, order_type,
           sum(amount)::DECIMAL(28, 2) AS sales
    FROM invoice_lines
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, online.sales AS online_sales
FROM totals own
LEFT JOIN totals online
  ON online.order_type = 'Online'
 AND online.month_start = own.month_start AND online.branch_id IS NOT DISTINCT FROM own.branch_id
