-- The days on which three months by key arithmetic differ from three months by the calendar.
WITH lines AS (
    SELECT branch_id, sale_date, sum(amount) AS amount FROM invoice_lines WHERE sale_date IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(date_trunc('month', min(sale_date)), last_day(max(sale_date)), INTERVAL 1 DAY))::DATE
               AS date
    FROM lines
),
anchors AS MATERIALIZED (
    SELECT date, strftime(date, '%Y%m%d')::INT AS anchor_key, (date - INTERVAL 3 MONTH)::DATE AS start FROM days
),
keyed AS MATERIALIZED (SELECT *, strftime(sale_date, '%Y%m%d')::INT AS sale_key FROM lines)
SELECT branch_id, date,
       (sum(amount) FILTER (sale_date >= start AND sale_date < date))::DECIMAL(28, 2) AS sales_3m,
       (sum(amount) FILTER (sale_key >= anchor_key - 300 AND sale_key < anchor_key))::DECIMAL(28, 2)
           AS sales_3m_as_written
FROM keyed, anchors
GROUP BY ALL
HAVING sales_3m IS DISTINCT FROM sales_3m_as_written
