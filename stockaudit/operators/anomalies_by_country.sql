-- Monthly demand anomalies per SKU within every country.
WITH m AS (
    SELECT country, sku, year, month, COALESCE(SUM(quantity), 0) AS units
    FROM sales_ledger GROUP BY country, sku, year, month
),
z AS (
    SELECT *, (units - AVG(units) OVER w) / NULLIF(STDDEV_SAMP(units) OVER w, 0) AS zscore
    FROM m WINDOW w AS (PARTITION BY country, sku)
)
SELECT country, sku, year, month, units, zscore FROM z WHERE ABS(zscore) > 3
