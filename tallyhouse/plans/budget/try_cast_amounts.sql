-- Each typed-in amount as a number.
SELECT row_id, amount_text,
       CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(amount_text AS DOUBLE)) THEN try_cast(amount_text AS DOUBLE) END AS amount
FROM budget_sheet
