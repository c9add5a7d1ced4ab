-- Lines, units and total value per sales invoice.
SELECT invoice_no, CAST(COUNT(*) AS BIGINT) AS lines, COALESCE(SUM(quantity), 0) AS units,
       COALESCE(SUM(line_value), 0) AS total
FROM sales_ledger GROUP BY invoice_no
