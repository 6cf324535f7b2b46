-- Each branch's sales under every period label at every month end.
WITH lines AS (
    SELECT branch_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), last_day(max(sale_date)), INTERVAL 1 DAY))::DATE
               AS date
    FROM lines
),
periods AS (
    SELECT date AS month_end,
           unnest(['Last Month', 'Last 3 Months', 'Last 12 Months', 'QTD', 'Calendar YTD', 'Fiscal YTD'])
               AS period_label,
           unnest([1, 3, 12, (month(date) - 1) % 3 + 1, month(date), (month(date) + 2) % 12 + 1]) AS months
    FROM days
    WHERE date = last_day(date)
)
SELECT branch_id, month_end, period_label,
       (sum(amount) FILTER (date_diff('month', sale_date, month_end) BETWEEN 0 AND months - 1))::DECIMAL(28, 2) AS sales
FROM lines, periods
GROUP BY ALL
