-- SKUs with cancellations but no sales line.
SELECT sku, CAST(COUNT(*) AS BIGINT) AS cancel_lines, COALESCE(SUM(ABS(quantity)), 0) AS units_cancelled
FROM cancel_ledger
WHERE sku NOT IN (SELECT sku FROM sales_ledger)
GROUP BY sku
