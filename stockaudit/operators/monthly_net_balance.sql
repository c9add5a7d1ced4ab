-- Units sold, signed units cancelled and net balance per (sku, year, month).
WITH s AS (SELECT sku, year, month, COALESCE(SUM(quantity), 0) AS q FROM sales_ledger GROUP BY ALL),
     c AS (SELECT sku, year, month, COALESCE(SUM(quantity), 0) AS q FROM cancel_ledger GROUP BY ALL)
SELECT COALESCE(s.sku, c.sku) AS sku, COALESCE(s.year, c.year) AS year, COALESCE(s.month, c.month) AS month,
       COALESCE(s.q, 0) AS units_sold, COALESCE(c.q, 0) AS units_cancelled,
       COALESCE(s.q, 0) + COALESCE(c.q, 0) AS net_units
FROM s FULL OUTER JOIN c ON s.sku = c.sku AND s.year = c.year AND s.month = c.month
