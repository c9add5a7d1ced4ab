-- Monthly units per SKU of the default slice with mean, sample deviation and z-score.
WITH m AS (
    SELECT sku, year, month, COALESCE(SUM(quantity), 0) AS units
    FROM sales_ledger WHERE country = 'United Kingdom' GROUP BY sku, year, month
),
s AS (
    SELECT *, AVG(units) OVER (PARTITION BY sku) AS mean, STDDEV_SAMP(units) OVER (PARTITION BY sku) AS stddev
    FROM m
)
SELECT sku, year, month, units, mean, stddev, (units - mean) / NULLIF(stddev, 0) AS zscore FROM s
