-- Newer extract plus the older extract's lines whose stripped invoice number
-- is not in the newer extract.
WITH cur AS (
    SELECT Invoice AS invoice_no, StockCode AS sku, Description AS description, Quantity AS quantity,
           InvoiceDate AS invoice_date, Price AS unit_price, CustomerID AS customer_id, Country AS country
    FROM retail_lines
),
old AS (
    SELECT InvoiceNo AS invoice_no, StockCode AS sku, Description AS description, Quantity AS quantity,
           InvoiceDate AS invoice_date, UnitPrice AS unit_price, CustomerID AS customer_id, Country AS country
    FROM retail_lines_legacy
),
keys AS (
    SELECT DISTINCT regexp_replace(invoice_no, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS k
    FROM cur
)
SELECT *, 'current' AS source FROM cur
UNION ALL
SELECT old.*, 'legacy' FROM old
WHERE NOT EXISTS (
    SELECT 1 FROM keys
    WHERE keys.k = regexp_replace(old.invoice_no, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
