-- Lines removed by the cleaning, with the first rule each fails.
SELECT invoice_no, sku, description, quantity, invoice_ts, unit_price, customer_id, country,
       is_cancelled, rule
FROM (
-- include: classified_lines
) l
WHERE rule IS NOT NULL
