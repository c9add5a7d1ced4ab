-- Clean lines per ledger.
WITH clean AS (
-- include: ingest_clean_ledgers
)
SELECT 'sales' AS ledger, CAST(COUNT(*) FILTER (WHERE NOT starts_with(invoice_no, 'C')) AS BIGINT) AS lines FROM clean
UNION ALL
SELECT 'cancellations', CAST(COUNT(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS BIGINT) FROM clean
