-- Each product's sales in each saved date range.
SELECT pick_id, product_id, count(*) AS line_count, sum(amount)::DECIMAL(28, 2) AS sales
FROM slicer_picks
JOIN invoice_lines ON sale_date BETWEEN from_date AND to_date
GROUP BY ALL
