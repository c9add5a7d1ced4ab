-- The fifteen turnover rows with the most units (ties by sku, description).
SELECT * FROM (
-- include: sku_turnover
) t
ORDER BY units DESC NULLS LAST, sku, description
LIMIT 15
