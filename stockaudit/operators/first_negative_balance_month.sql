-- First month whose running net balance of a SKU falls below zero.
WITH m AS (
-- include: monthly_net_balance
),
r AS (
    SELECT sku, year, month,
           SUM(net_units) OVER (PARTITION BY sku ORDER BY year, month
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
    FROM m
)
SELECT sku, year, month, running_net FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY year, month) AS k
    FROM r WHERE running_net < 0)
WHERE k = 1
