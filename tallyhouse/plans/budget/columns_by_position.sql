-- The first and third column, and the first again.
SELECT #1 AS row_id, #3 AS channel, #1 AS first_column_copy FROM budget_sheet
