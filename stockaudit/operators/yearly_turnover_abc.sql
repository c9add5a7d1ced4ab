-- Units, revenue and units-ranked ABC class of every SKU within each year.
WITH per_sku AS (
    SELECT year, sku, SUM(quantity) AS units, SUM(line_value) AS revenue,
           PERCENT_RANK() OVER (PARTITION BY year ORDER BY SUM(quantity) DESC NULLS LAST) AS p
    FROM sales_ledger GROUP BY year, sku
)
SELECT year, sku, units, ROUND(CAST(CAST(revenue AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS revenue,
       CASE WHEN p <= 0.20 THEN 'A' WHEN p <= 0.50 THEN 'B' ELSE 'C' END AS abc_class
FROM per_sku
