-- Once every sales line has arrived: lines, units, revenue and distinct
-- invoices per SKU.
SELECT sku, CAST(COUNT(*) AS BIGINT) AS lines, SUM(quantity) AS units, SUM(line_value) AS revenue,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM sales_ledger GROUP BY sku
