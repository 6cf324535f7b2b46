-- Each status code with its label.
SELECT row_id, status_code,
       CASE status_code WHEN 'A' THEN 'Approved' WHEN 'D' THEN 'Draft' ELSE status_code END AS status
FROM budget_sheet
