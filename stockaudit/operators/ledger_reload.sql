-- Every row of both ledgers in ledger column order.
SELECT invoice_no, sku, description, quantity, invoice_ts, unit_price, customer_id, country,
       is_cancelled, line_value, year, month, weekday, hour FROM sales_ledger
UNION ALL
SELECT invoice_no, sku, description, quantity, invoice_ts, unit_price, customer_id, country,
       is_cancelled, line_value, year, month, weekday, hour FROM cancel_ledger
