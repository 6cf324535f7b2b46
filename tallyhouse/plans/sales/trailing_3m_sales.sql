-- Each branch's last three months, for every day.
WITH lines AS (
    SELECT branch_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), last_day(max(sale_date)), INTERVAL 1 DAY))::DATE
               AS date
    FROM lines
),
windows AS (
    SELECT branch_id, date,
           CASE WHEN date = last_day(date) THEN last_day(date - INTERVAL 3 MONTH)
                ELSE (date - INTERVAL 3 MONTH)::DATE END + 1 AS window_start
    FROM days, (SELECT DISTINCT branch_id FROM lines)
)
SELECT windows.*, sum(amount)::DECIMAL(28, 2) AS sales_3m
FROM windows
LEFT JOIN lines ON lines.branch_id IS NOT DISTINCT FROM windows.branch_id AND sale_date BETWEEN window_start AND date
GROUP BY ALL
