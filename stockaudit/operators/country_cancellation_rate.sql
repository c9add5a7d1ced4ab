-- Units sold, units cancelled and the cancellation rate per country.
WITH s AS (SELECT country, COALESCE(SUM(quantity), 0) AS units_sold FROM sales_ledger GROUP BY country),
     c AS (SELECT country, COALESCE(SUM(ABS(quantity)), 0) AS units_cancelled FROM cancel_ledger GROUP BY country)
SELECT COALESCE(s.country, c.country) AS country, COALESCE(units_sold, 0) AS units_sold,
       COALESCE(units_cancelled, 0) AS units_cancelled,
       COALESCE(units_cancelled, 0) * 100.0 / NULLIF(COALESCE(units_sold, 0), 0) AS cancel_rate_pct
FROM s FULL OUTER JOIN c ON s.country = c.country
