-- Each branch's postings in the quarter and the month before each anchor.
WITH anchors AS (
    SELECT pick_id,
           strftime(to_date, '%Y%m%d')::INT AS anchor_key,
           strftime(to_date - INTERVAL 3 MONTH, '%Y%m%d')::INT AS key_3m,
           strftime(to_date - INTERVAL 1 MONTH, '%Y%m%d')::INT AS key_1m
    FROM slicer_picks
    WHERE to_date IS NOT NULL
)
SELECT pick_id, branch_id, anchor_key,
       (sum(amount) FILTER (date_key >= anchor_key - 300 AND date_key < anchor_key))::DECIMAL(28, 2)
           AS sales_3m_as_written,
       (sum(amount) FILTER (date_key >= key_3m AND date_key < anchor_key))::DECIMAL(28, 2) AS sales_3m,
       (sum(amount) FILTER (date_key >= anchor_key - 100 AND date_key < anchor_key))::DECIMAL(28, 2)
           AS sales_1m_as_written,
       (sum(amount) FILTER (date_key >= key_1m AND date_key < anchor_key))::DECIMAL(28, 2) AS sales_1m
FROM anchors, invoice_lines
GROUP BY ALL
