-- Date range, distinct SKUs, customers, countries and missing customers of both ledgers.
WITH l AS (
    SELECT invoice_ts, sku, customer_id, country FROM sales_ledger
    UNION ALL SELECT invoice_ts, sku, customer_id, country FROM cancel_ledger
)
SELECT CAST(MIN(invoice_ts) AS DATE) AS first_date, CAST(MAX(invoice_ts) AS DATE) AS last_date,
       CAST(COUNT(DISTINCT sku) AS BIGINT) AS skus, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT country) AS BIGINT) AS countries,
       CAST(COUNT(*) - COUNT(customer_id) AS BIGINT) AS null_customers,
       (COUNT(*) - COUNT(customer_id)) * 100.0 / NULLIF(COUNT(*), 0) AS null_customer_pct
FROM l
