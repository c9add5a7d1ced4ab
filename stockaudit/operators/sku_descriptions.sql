-- Distinct (sku, description) pairs of the default slice.
SELECT DISTINCT sku, description FROM sales_ledger WHERE country = 'United Kingdom'
