-- Invoices, units and revenue per weekday-hour slot.
SELECT weekday, hour, CAST(COUNT(DISTINCT invoice_no) AS BIGINT) AS invoices, SUM(quantity) AS units,
       ROUND(CAST(CAST(SUM(line_value) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE AS revenue
FROM sales_ledger GROUP BY weekday, hour
