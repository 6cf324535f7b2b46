-- The 30-column calendar from the year of the first sale, as seen on 2025-01-15.
WITH days AS (
    SELECT unnest(generate_series(date_trunc('year', min(sale_date)), DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date,
           DATE '2025-01-15' AS today
    FROM invoice_lines
)
SELECT date,
       year(date)::INT AS year,
       make_date(year(date), 1, 1) AS year_start,
       make_date(year(date), 12, 31) AS year_end,
       month(date)::INT AS month,
       date_trunc('month', date)::DATE AS month_start,
       last_day(date) AS month_end,
       day(last_day(date))::INT AS days_in_month,
       day(date)::INT AS day,
       dayname(date) AS day_name,
       (isodow(date) - 1)::INT AS day_of_week,
       dayofyear(date)::INT AS day_of_year,
       monthname(date) AS month_name,
       left(monthname(date), 3) AS month_abbr,
       quarter(date)::INT AS quarter,
       date_trunc('quarter', date)::DATE AS quarter_start,
       (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end,
       (date_diff('day', date_trunc('week', year_start), date) // 7 + 1)::INT AS week_of_year,
       (date_diff('day', date_trunc('week', month_start), date) // 7 + 1)::INT AS week_of_month,
       date_trunc('week', date)::DATE AS week_start,
       week_start + 6 AS week_end,
       year(date)::INT AS fiscal_year,
       quarter(date)::INT AS fiscal_quarter,
       month(date)::INT AS fiscal_month,
       date_diff('day', today, date)::INT AS day_offset,
       date_diff('month', today, date)::INT AS month_offset,
       date_diff('year', today, date)::INT AS year_offset,
       date_diff('quarter', today, date)::INT AS quarter_offset,
       strftime(date, '%b %Y') AS year_month,
       strftime(date, '%Y%m')::INT AS year_month_code
FROM days
