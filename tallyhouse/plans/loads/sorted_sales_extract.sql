-- The lines of fiscal year 2024, numbered from the largest.
SELECT row_number() OVER (ORDER BY amount DESC NULLS LAST, sale_date, invoice_id NULLS LAST, line_no NULLS LAST)
           AS position,
       invoice_id, line_no, sale_date, amount AS sales
FROM invoice_lines
WHERE sale_date >= '2023-10-01' AND sale_date < '2024-10-01'
