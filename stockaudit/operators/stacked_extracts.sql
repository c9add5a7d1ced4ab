-- Both raw extracts under canonical names, raw text unchanged.
SELECT Invoice AS invoice_no, StockCode AS sku, Description AS description, Quantity AS quantity,
       InvoiceDate AS invoice_date, Price AS unit_price, CustomerID AS customer_id, Country AS country
FROM retail_lines
UNION ALL
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country
FROM retail_lines_legacy
