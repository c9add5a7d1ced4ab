-- The twenty slice SKUs with the highest rate of units cancelled (all
-- cancellations), one row per slice description; ties by sku.
WITH s AS (SELECT * FROM sales_ledger WHERE country = 'United Kingdom'),
sold AS (SELECT sku, COALESCE(SUM(quantity), 0) AS sold FROM s GROUP BY sku),
cancelled AS (SELECT sku, COALESCE(SUM(ABS(quantity)), 0) AS cancelled FROM cancel_ledger GROUP BY sku),
top AS (
    SELECT sold.sku, sold, COALESCE(cancelled, 0) AS cancelled,
           COALESCE(cancelled, 0) * 100.0 / sold AS rate
    FROM sold LEFT JOIN cancelled USING (sku)
    WHERE sold > 100
    ORDER BY rate DESC, sku LIMIT 20
)
SELECT top.sku, d.description, sold, cancelled, rate
FROM top JOIN (SELECT DISTINCT sku, description FROM s) d USING (sku)
