-- Sales by territory, category and fiscal quarter.
SELECT territory, category,
       'FY ' || (year(sale_date) + (month(sale_date) >= 10)::INT) AS fiscal_year_name,
       'Q' || (quarter(sale_date) % 4 + 1) AS fiscal_quarter_name,
       count(*) AS line_count,
       sum(amount)::DECIMAL(28, 2) AS sales
FROM invoice_lines
LEFT JOIN branches USING (branch_id)
LEFT JOIN products USING (product_id)
GROUP BY ALL
