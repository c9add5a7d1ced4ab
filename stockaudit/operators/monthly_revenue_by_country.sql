-- Revenue per calendar month of every country.
SELECT country, year, month, printf('%d-%02d', year, month) AS period, COALESCE(SUM(line_value), 0) AS revenue
FROM sales_ledger GROUP BY country, year, month
