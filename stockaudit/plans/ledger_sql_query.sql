-- The example ledger query with min_lines = 10: units sold and cancelled per
-- country with at least ten sales lines.
SELECT s.country, s.lines, s.units_sold, COALESCE(c.units_cancelled, 0) AS units_cancelled
FROM (SELECT country, CAST(COUNT(*) AS BIGINT) AS lines, SUM(quantity) AS units_sold
      FROM sales_ledger GROUP BY country) s
LEFT JOIN (SELECT country, SUM(ABS(quantity)) AS units_cancelled
           FROM cancel_ledger GROUP BY country) c
  ON s.country = c.country
WHERE s.lines >= 10
