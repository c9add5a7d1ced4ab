-- Revenue, distinct SKUs and invoices and lines per (year, country).
SELECT year, country, COALESCE(SUM(line_value), 0) AS revenue, CAST(COUNT(DISTINCT sku) AS BIGINT) AS skus,
       CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices, CAST(COUNT(*) AS BIGINT) AS lines
FROM sales_ledger GROUP BY year, country
