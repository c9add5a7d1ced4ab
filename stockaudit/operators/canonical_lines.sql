-- Canonical lines of both raw extracts: typed, normalized, flagged.
SELECT invoice_no, sku, description, quantity, invoice_ts, unit_price, customer_id, country, is_cancelled
FROM (
-- include: canonical_source_lines
) c
