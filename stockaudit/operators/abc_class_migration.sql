-- SKUs whose yearly units-ranked class changes from one year to the next.
WITH y AS (
-- include: yearly_turnover_abc
)
SELECT a.sku, a.year AS year_from, a.abc_class AS class_from, b.abc_class AS class_to
FROM y a JOIN y b ON a.sku = b.sku AND b.year = a.year + 1
WHERE a.abc_class <> b.abc_class
