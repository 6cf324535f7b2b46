-- The sales table with one copy of each row.
SELECT DISTINCT * FROM invoice_lines
