-- Current and historical lines, less marked and superseded ones.
SELECT invoice_id, line_no, amount, order_type AS order_kind, date_key
FROM (SELECT *, true AS is_current FROM invoice_feed UNION ALL BY NAME SELECT *, false AS is_current FROM invoice_lines)
WHERE order_type != 'DO NOT USE' AND (is_current OR date_key NOT IN (20240201, 20240301, 20240401, 20240501))
