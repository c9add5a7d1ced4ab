-- Monthly units and revenue of the SKUs in the ten best-selling (sku, description) rows.
WITH top AS (
    SELECT sku FROM (
        SELECT sku, description, SUM(quantity) AS units FROM sales_ledger
        GROUP BY sku, description ORDER BY units DESC NULLS LAST, sku, description LIMIT 10)
)
SELECT sku, year, month, SUM(quantity) AS units,
       ROUND(CAST(CAST(SUM(line_value) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS revenue
FROM sales_ledger
WHERE sku IN (SELECT sku FROM top)
GROUP BY sku, year, month
