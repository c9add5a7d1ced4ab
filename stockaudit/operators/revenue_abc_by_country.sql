-- Revenue-ranked position and ABC class of each SKU within every country.
-- Tied revenues may take their places in any order; this text orders them by sku.
WITH per_sku AS (
    SELECT country, sku, COALESCE(SUM(line_value), 0) AS revenue, COALESCE(SUM(quantity), 0) AS units
    FROM sales_ledger GROUP BY country, sku
),
pos AS (
    SELECT *, (ROW_NUMBER() OVER (PARTITION BY country ORDER BY revenue DESC, sku) - 1) * 1.0
              / COUNT(*) OVER (PARTITION BY country) AS position_pct
    FROM per_sku
)
SELECT country, sku, revenue, units, position_pct,
       CASE WHEN position_pct <= 0.20 THEN 'A' WHEN position_pct <= 0.50 THEN 'B' ELSE 'C' END AS abc_class
FROM pos
