-- The 8-column calendar between the extremes of the workbook's entry dates.
WITH entries AS (
    SELECT try_cast(trim(entry_date, ' ') AS DATE) AS day
    FROM budget_sheet
    WHERE regexp_full_match(entry_date, ' *\d{4}-\d\d-\d\d *') AND NOT contains(entry_date, '0000')
),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM entries)
SELECT date,
       year(date)::INT AS year,
       month(date)::INT AS month,
       day(date)::INT AS day,
       quarter(date)::INT AS quarter,
       monthname(date) AS month_name,
       dayofweek(date)::INT AS day_of_week,
       strftime(date, '%U')::INT + (dayofweek(date_trunc('year', date)) != 0)::INT AS week_of_year
FROM days
