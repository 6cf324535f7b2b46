-- The sales table with each line's posting date and month.
SELECT *,
       CASE WHEN date_key BETWEEN 10000000 AND 99999999
            THEN try_strptime(date_key::VARCHAR, '%Y%m%d')::DATE END AS posted_date,
       date_trunc('month', posted_date)::DATE AS month_start,
       strftime(month_start, '%Y%m%d')::INT AS month_start_key
FROM invoice_lines
