-- Total revenue and the mean of per-invoice totals (unpriced invoices count as 0).
WITH inv AS (SELECT invoice_no, COALESCE(SUM(line_value), 0) AS total FROM sales_ledger GROUP BY invoice_no)
SELECT COALESCE(SUM(total), 0) AS revenue, AVG(total) AS avg_ticket FROM inv
