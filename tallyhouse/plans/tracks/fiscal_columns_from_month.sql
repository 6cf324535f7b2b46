-- The fiscal period of each release.
WITH parts AS (
    SELECT track_id,
           CASE WHEN release_year BETWEEN 1 AND 9999 THEN release_year END AS y,
           CASE WHEN release_month BETWEEN 1 AND 12 THEN release_month END AS m
    FROM tracks
)
SELECT track_id,
       y + m // 10 AS fiscal_year,
       (m + 2) % 12 + 1 AS fiscal_month,
       (fiscal_month + 2) // 3 AS fiscal_quarter,
       'FY ' || fiscal_year AS fiscal_year_name,
       make_date(y, m, 1) AS month_start
FROM parts
