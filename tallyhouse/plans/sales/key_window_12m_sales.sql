-- Each branch's postings in the year before each anchor.
WITH anchors AS (
    SELECT pick_id,
           strftime(to_date, '%Y%m%d')::INT AS anchor_key,
           strftime(to_date - INTERVAL 12 MONTH, '%Y%m%d')::INT AS key_12m
    FROM slicer_picks
    WHERE to_date IS NOT NULL
)
SELECT pick_id, branch_id, anchor_key,
       (sum(amount) FILTER (date_key >= anchor_key - 10000 AND date_key < anchor_key))::DECIMAL(28, 2) AS sales_by_key,
       (sum(amount) FILTER (date_key >= key_12m AND date_key < anchor_key))::DECIMAL(28, 2) AS sales_by_months
FROM anchors, invoice_lines
GROUP BY ALL
