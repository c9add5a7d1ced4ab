-- Units, revenue and invoices per (sku, year, month).
SELECT sku, year, month, SUM(quantity) AS units, SUM(line_value) AS revenue,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices
FROM sales_ledger GROUP BY sku, year, month
