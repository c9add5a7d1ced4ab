-- Revenue and distinct SKUs, invoices and countries of the default slice.
SELECT COALESCE(SUM(line_value), 0) AS revenue, CAST(COUNT(DISTINCT sku) AS BIGINT) AS skus,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(COUNT(DISTINCT country) AS BIGINT) AS countries
FROM sales_ledger WHERE country = 'United Kingdom'
