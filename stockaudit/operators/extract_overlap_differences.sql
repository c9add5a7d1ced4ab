-- Invoices found in both extracts after normalization, with each copy's
-- lines, units and value and whether the copies disagree.
WITH c AS (
-- include: canonical_source_lines
),
per_invoice AS (
    SELECT source, invoice_no, COUNT(*) AS lines, COALESCE(SUM(quantity), 0) AS units,
           COALESCE(SUM(quantity * unit_price), 0) AS value
    FROM c GROUP BY source, invoice_no
)
SELECT cur.invoice_no, CAST(cur.lines AS BIGINT) AS current_lines, cur.units AS current_units,
       cur.value AS current_value, CAST(old.lines AS BIGINT) AS legacy_lines, old.units AS legacy_units,
       old.value AS legacy_value,
       (cur.lines <> old.lines OR cur.units <> old.units OR ABS(cur.value - old.value) > 1e-6) AS differs
FROM per_invoice cur JOIN per_invoice old
  ON cur.invoice_no = old.invoice_no AND cur.source = 'retail_lines' AND old.source = 'retail_lines_legacy'
