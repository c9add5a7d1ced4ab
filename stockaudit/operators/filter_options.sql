-- Years (as text) and countries a user can pick.
SELECT DISTINCT 'year' AS dimension, CAST(year AS VARCHAR) AS value FROM sales_ledger
UNION ALL
SELECT DISTINCT 'country', country FROM sales_ledger
