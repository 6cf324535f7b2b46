-- The workbook rows in which every value converts.
SELECT row_id,
       try_cast(sheet.entry_date AS DATE) AS entry_date,
       try_cast(units_text AS INT) AS units,
       try_cast(amount_text AS DECIMAL(18, 2)) AS amount
FROM budget_sheet sheet
WHERE (sheet.entry_date IS NULL
       OR regexp_full_match(sheet.entry_date, ' *\d{4}-\d\d-\d\d *') AND year(try_cast(sheet.entry_date AS DATE)) > 0)
  AND (units_text IS NULL OR regexp_full_match(units_text, ' *[+-]?\d+ *') AND units IS NOT NULL)
  AND (amount_text IS NULL OR regexp_full_match(amount_text, ' *[+-]?\d{1,16}(\.\d\d?)? *'))
