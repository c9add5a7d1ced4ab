-- Groups of identical raw lines of the newer extract with two or more copies.
SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, CustomerID, Country,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM retail_lines
GROUP BY ALL
HAVING COUNT(*) > 1
