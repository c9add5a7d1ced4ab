-- For each raw extract and required column, whether a header maps to it.
WITH headers AS (
    SELECT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('retail_lines', 'retail_lines_legacy')
),
aliases(header, required_column) AS (
    VALUES ('Invoice', 'invoice_no'), ('InvoiceNo', 'invoice_no'), ('StockCode', 'sku'),
           ('Description', 'description'), ('Quantity', 'quantity'), ('InvoiceDate', 'invoice_ts'),
           ('Price', 'unit_price'), ('UnitPrice', 'unit_price'), ('Customer ID', 'customer_id'),
           ('CustomerID', 'customer_id'), ('Country', 'country')
),
tables_(table_name) AS (VALUES ('retail_lines'), ('retail_lines_legacy')),
required(required_column) AS (
    VALUES ('invoice_no'), ('sku'), ('description'), ('quantity'), ('invoice_ts'),
           ('unit_price'), ('customer_id'), ('country')
)
SELECT t.table_name, r.required_column,
       EXISTS (SELECT 1 FROM headers h JOIN aliases a ON h.column_name = a.header
               WHERE h.table_name = t.table_name AND a.required_column = r.required_column) AS present
FROM tables_ t CROSS JOIN required r
