-- Turnover per (sku, description) with the units-ranked ABC class.
-- Money rounds the shortest decimal text of the sum, halves away from zero.
WITH per_pair AS (
    SELECT sku, description, SUM(quantity) AS units, SUM(line_value) AS revenue,
           COUNT(DISTINCT invoice_no) AS invoices,
           CAST(MIN(invoice_ts) AS DATE) AS first_sale, CAST(MAX(invoice_ts) AS DATE) AS last_sale,
           PERCENT_RANK() OVER (ORDER BY SUM(quantity) DESC NULLS LAST) AS p
    FROM sales_ledger GROUP BY sku, description
)
SELECT sku, description, units,
       ROUND(CAST(CAST(revenue AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS revenue,
       CAST(invoices AS BIGINT) AS invoices, first_sale, last_sale,
       CASE WHEN p <= 0.20 THEN 'A' WHEN p <= 0.50 THEN 'B' ELSE 'C' END AS abc_class
FROM per_pair
