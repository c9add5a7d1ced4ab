-- SKU-months of the default slice with |z| > 3, one row per slice description.
WITH z AS (
-- include: monthly_sku_zscores
)
SELECT z.sku, d.description, year, month, units, zscore
FROM z JOIN (SELECT DISTINCT sku, description FROM sales_ledger WHERE country = 'United Kingdom') d USING (sku)
WHERE ABS(zscore) > 3
