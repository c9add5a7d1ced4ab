-- Revenue-ranked position and ABC class of each SKU in the default slice.
-- Tied revenues may take their places in any order; this text orders them by sku.
WITH per_sku AS (
    SELECT sku, COALESCE(SUM(line_value), 0) AS revenue, COALESCE(SUM(quantity), 0) AS units
    FROM sales_ledger WHERE country = 'United Kingdom' GROUP BY sku
),
pos AS (
    SELECT *, (ROW_NUMBER() OVER (ORDER BY revenue DESC, sku) - 1) * 1.0 / COUNT(*) OVER () AS position_pct
    FROM per_sku
)
SELECT sku, revenue, units, position_pct,
       CASE WHEN position_pct <= 0.20 THEN 'A' WHEN position_pct <= 0.50 THEN 'B' ELSE 'C' END AS abc_class
FROM pos
