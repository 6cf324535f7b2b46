-- Division, department and team as one label.
SELECT row_id, concat_ws(' ', division, department, team) AS org_label FROM budget_sheet
