-- Sales lines of the default slice: every year, United Kingdom only.
SELECT * FROM sales_ledger WHERE country = 'United Kingdom'
