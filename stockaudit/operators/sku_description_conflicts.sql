-- SKUs sold under two or more descriptions.
SELECT sku, CAST(COUNT(DISTINCT description) AS BIGINT) AS descriptions, CAST(COUNT(*) AS BIGINT) AS lines,
       MIN(description) AS first_description, MAX(description) AS last_description
FROM sales_ledger GROUP BY sku
HAVING COUNT(DISTINCT description) >= 2
