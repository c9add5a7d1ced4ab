-- Clean lines of both extracts: every line that passes the five rules.
SELECT invoice_no, sku, description, quantity, invoice_ts, unit_price, customer_id, country,
       is_cancelled, line_value, year, month, weekday, hour
FROM (
-- include: classified_lines
) l
WHERE rule IS NULL
