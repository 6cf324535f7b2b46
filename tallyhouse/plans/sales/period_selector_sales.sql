-- The sales that each selection's period label picks, per branch.
WITH picks AS (
    SELECT *,
           CASE period_label WHEN 'Last 3 Months' THEN 3 WHEN 'Last 12 Months' THEN 12 END AS months,
           (to_date - to_months(months))::DATE AS earlier,
           CASE period_label
               WHEN 'Last Month' THEN from_date
               WHEN 'QTD' THEN date_trunc('quarter', to_date)::DATE
               WHEN 'Calendar YTD' THEN make_date(year(to_date), 1, 1)
               WHEN 'Fiscal YTD' THEN make_date(year(to_date) - (month(to_date) < 10)::INT, 10, 1)
               ELSE if(to_date = last_day(to_date), last_day(earlier), earlier) + 1
           END AS start
    FROM slicer_picks
)
SELECT pick_id, branch_id, period_label,
       (sum(amount) FILTER (sale_date BETWEEN start AND to_date))::DECIMAL(28, 2) AS sales
FROM picks, invoice_lines
GROUP BY ALL
