-- Once both ledgers have arrived: units sold, absolute units cancelled and
-- the rate per SKU present in either.
WITH mv AS (
    SELECT sku, quantity, TRUE AS from_sales FROM sales_ledger
    UNION ALL SELECT sku, quantity, FALSE FROM cancel_ledger
)
SELECT sku, COALESCE(SUM(quantity) FILTER (WHERE from_sales), 0) AS units_sold,
       COALESCE(SUM(ABS(quantity)) FILTER (WHERE NOT from_sales), 0) AS units_cancelled,
       COALESCE(SUM(ABS(quantity)) FILTER (WHERE NOT from_sales), 0) * 100.0
           / NULLIF(COALESCE(SUM(quantity) FILTER (WHERE from_sales), 0), 0) AS cancel_rate_pct
FROM mv GROUP BY sku
