-- The keyed calendar with fiscal columns, over the valid date keys of the sales table.
WITH posted AS (
    SELECT try_strptime(date_key::VARCHAR, '%Y%m%d') AS day
    FROM invoice_lines
    WHERE date_key BETWEEN 10000000 AND 99999999
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM posted)
SELECT strftime(date, '%Y%m%d')::INT AS date_key,
       date,
       year(date)::INT AS year,
       quarter(date)::INT AS quarter,
       'Q' || quarter(date) AS quarter_name,
       month(date)::INT AS month,
       rpad(monthname(date), 10, ' ') AS month_name,
       left(monthname(date), 3) AS month_abbr,
       day(date)::INT AS day,
       (dayofweek(date) + 1)::INT AS day_of_week,
       rpad(dayname(date), 10, ' ') AS day_name,
       left(dayname(date), 3) AS day_abbr,
       (year(date) + (month(date) >= 10)::INT)::INT AS fiscal_year,
       (quarter(date) % 4 + 1)::INT AS fiscal_quarter,
       ((month(date) + 2) % 12 + 1)::INT AS fiscal_month,
       strftime(date, '%b %Y') AS year_month,
       'FY ' || fiscal_year AS fiscal_year_name,
       'Q' || fiscal_quarter AS fiscal_quarter_name
FROM days
