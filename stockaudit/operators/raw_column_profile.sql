-- Row count, column position, type and nulls of each raw extract's columns.
WITH cur AS (
    SELECT COUNT(*) AS n, COUNT(*) - COUNT(Invoice) AS c1, COUNT(*) - COUNT(StockCode) AS c2,
           COUNT(*) - COUNT(Description) AS c3, COUNT(*) - COUNT(Quantity) AS c4,
           COUNT(*) - COUNT(InvoiceDate) AS c5, COUNT(*) - COUNT(Price) AS c6,
           COUNT(*) - COUNT(CustomerID) AS c7, COUNT(*) - COUNT(Country) AS c8
    FROM retail_lines
),
old AS (
    SELECT COUNT(*) AS n, COUNT(*) - COUNT(InvoiceNo) AS c1, COUNT(*) - COUNT(StockCode) AS c2,
           COUNT(*) - COUNT(Description) AS c3, COUNT(*) - COUNT(Quantity) AS c4,
           COUNT(*) - COUNT(InvoiceDate) AS c5, COUNT(*) - COUNT(UnitPrice) AS c6,
           COUNT(*) - COUNT(CustomerID) AS c7, COUNT(*) - COUNT(Country) AS c8,
           COUNT(*) - COUNT(Notes) AS c9
    FROM retail_lines_legacy
),
rows_ AS (
    SELECT 'retail_lines' AS table_name, 'Invoice' AS column_name, 1 AS position, c1 AS null_count, n FROM cur
    UNION ALL SELECT 'retail_lines', 'StockCode', 2, c2, n FROM cur
    UNION ALL SELECT 'retail_lines', 'Description', 3, c3, n FROM cur
    UNION ALL SELECT 'retail_lines', 'Quantity', 4, c4, n FROM cur
    UNION ALL SELECT 'retail_lines', 'InvoiceDate', 5, c5, n FROM cur
    UNION ALL SELECT 'retail_lines', 'Price', 6, c6, n FROM cur
    UNION ALL SELECT 'retail_lines', 'CustomerID', 7, c7, n FROM cur
    UNION ALL SELECT 'retail_lines', 'Country', 8, c8, n FROM cur
    UNION ALL SELECT 'retail_lines_legacy', 'InvoiceNo', 1, c1, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'StockCode', 2, c2, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'Description', 3, c3, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'Quantity', 4, c4, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'InvoiceDate', 5, c5, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'UnitPrice', 6, c6, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'CustomerID', 7, c7, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'Country', 8, c8, n FROM old
    UNION ALL SELECT 'retail_lines_legacy', 'Notes', 9, c9, n FROM old
)
SELECT table_name, column_name, CAST(position AS INTEGER) AS position, 'string' AS data_type,
       CAST(null_count AS BIGINT) AS null_count, CAST(n AS BIGINT) AS row_count
FROM rows_
