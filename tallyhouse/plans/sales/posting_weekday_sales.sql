-- Lines and sales by the year and weekday of posting.
WITH lines AS (
    SELECT amount,
           CASE WHEN date_key BETWEEN 20090101 AND 20491231 THEN try_strptime(date_key::VARCHAR, '%Y%m%d') END AS posted
    FROM invoice_lines
)
SELECT year(posted)::INT AS year, (dayofweek(posted) + 1)::INT AS day_of_week, left(dayname(posted), 3) AS day_abbr,
       count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS sales
FROM lines
GROUP BY ALL
