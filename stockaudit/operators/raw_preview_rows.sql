-- First three stored rows of each raw extract, raw text under canonical names.
SELECT * FROM (
    SELECT 'retail_lines' AS table_name, CAST(row_number() OVER () AS INTEGER) AS row_number,
           Invoice AS invoice_no, StockCode AS sku, Description AS description, Quantity AS quantity,
           InvoiceDate AS invoice_date, Price AS unit_price, CustomerID AS customer_id, Country AS country
    FROM (SELECT * FROM retail_lines LIMIT 3)
)
UNION ALL
SELECT * FROM (
    SELECT 'retail_lines_legacy', CAST(row_number() OVER () AS INTEGER),
           InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
    FROM (SELECT * FROM retail_lines_legacy LIMIT 3)
)
