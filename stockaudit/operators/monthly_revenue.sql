-- Revenue per calendar month of the default slice.
SELECT year, month, printf('%d-%02d', year, month) AS period, COALESCE(SUM(line_value), 0) AS revenue
FROM sales_ledger WHERE country = 'United Kingdom' GROUP BY year, month
