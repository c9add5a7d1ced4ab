-- (sku, description) pairs whose slice units plus all cancellations are negative.
WITH mv AS (
    SELECT sku, description, quantity FROM sales_ledger WHERE country = 'United Kingdom'
    UNION ALL SELECT sku, description, quantity FROM cancel_ledger
)
SELECT sku, description, COALESCE(SUM(quantity), 0) AS net_units
FROM mv GROUP BY sku, description
HAVING COALESCE(SUM(quantity), 0) < 0
