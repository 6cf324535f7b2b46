-- The workbook's totals by fiscal quarter, channel and status.
WITH cleaned AS (
    SELECT channel, status_code,
           CASE WHEN regexp_full_match(entry_date, ' *\d{4}-\d\d-\d\d *') AND NOT contains(entry_date, '0000')
                THEN try_cast(trim(entry_date, ' ') AS DATE) + INTERVAL 3 MONTH END AS ahead,
           CASE WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(amount_text AS DOUBLE)) THEN try_cast(amount_text AS DOUBLE) END AS amount
    FROM budget_sheet
)
SELECT 'FY ' || year(ahead) AS fiscal_year_name, quarter(ahead)::INT AS fiscal_quarter,
       if(channel IN ('Retail', 'Wholesale', 'Online', 'Export', 'Partner', ''), channel, 'Other') AS channel_group,
       CASE status_code WHEN 'A' THEN 'Approved' WHEN 'D' THEN 'Draft' ELSE status_code END AS status,
       count(*) AS entry_count, count(amount) AS amount_count, sum(amount) AS budget
FROM cleaned
GROUP BY ALL
