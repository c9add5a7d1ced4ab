-- Canonical lines (with their extract) with the first cleaning rule each
-- fails (null if none) and the derived ledger fields.
SELECT c.*,
       CASE WHEN invoice_ts IS NULL THEN 'invalid_date'
            WHEN unit_price <= 0 AND NOT is_cancelled THEN 'nonpositive_price'
            WHEN quantity = 0 THEN 'zero_quantity'
            WHEN sku IN ('POST', 'D', 'C2', 'M', 'BANK CHARGES', 'PADS', 'DOT') THEN 'system_code'
            WHEN description IN ('', 'Nan', 'nan', 'None') THEN 'blank_description'
       END AS rule,
       quantity * unit_price AS line_value,
       CAST(year(invoice_ts) AS INTEGER) AS year,
       CAST(month(invoice_ts) AS INTEGER) AS month,
       dayname(invoice_ts) AS weekday,
       CAST(hour(invoice_ts) AS INTEGER) AS hour
FROM (
-- include: canonical_source_lines
) c
