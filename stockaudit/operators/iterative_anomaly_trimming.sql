-- Repeated z-score trimming of the default slice's monthly series: each
-- round rescores a SKU's unflagged months against their own mean and sample
-- deviation; a SKU drops out after a round that flags none of its months.
WITH RECURSIVE m AS (
    SELECT sku, year, month, COALESCE(SUM(quantity), 0) AS units
    FROM sales_ledger WHERE country = 'United Kingdom' GROUP BY sku, year, month
),
r AS (
    SELECT 0 AS k, sku, year, month, units, CAST(NULL AS INTEGER) AS flagged, CAST(NULL AS DOUBLE) AS z,
           TRUE AS go
    FROM m
    UNION ALL
    SELECT k + 1, sku, year, month, units,
           CASE WHEN hit THEN k + 1 ELSE flagged END,
           CASE WHEN hit THEN score ELSE z END,
           MAX(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY sku) = 1
    FROM (
        SELECT *, COALESCE(flagged IS NULL AND sd > 0 AND ABS(score) > 3, FALSE) AS hit
        FROM (
            SELECT *, (units - mu) / NULLIF(sd, 0) AS score
            FROM (
                SELECT *, AVG(CASE WHEN flagged IS NULL THEN units END) OVER (PARTITION BY sku) AS mu,
                          STDDEV_SAMP(CASE WHEN flagged IS NULL THEN units END) OVER (PARTITION BY sku) AS sd
                FROM r WHERE go
            )
        )
    )
)
SELECT sku, year, month, flagged AS round, units, z AS zscore
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku, year, month ORDER BY k DESC) AS latest FROM r)
WHERE latest = 1 AND flagged IS NOT NULL
