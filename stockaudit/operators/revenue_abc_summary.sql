-- SKUs, revenue and revenue share per revenue-ranked ABC class of the default slice.
WITH c AS (
-- include: revenue_abc
)
SELECT abc_class, CAST(COUNT(*) AS BIGINT) AS skus, SUM(revenue) AS revenue,
       SUM(revenue) * 100.0 / NULLIF(SUM(SUM(revenue)) OVER (), 0) AS revenue_pct
FROM c GROUP BY abc_class
