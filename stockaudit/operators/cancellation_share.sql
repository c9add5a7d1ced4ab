-- Cancelled raw lines (stripped invoice starts with capital C) and their share.
WITH inv AS (
    SELECT Invoice AS invoice_no FROM retail_lines
    UNION ALL SELECT InvoiceNo FROM retail_lines_legacy
),
flags AS (
    SELECT starts_with(regexp_replace(coalesce(invoice_no, 'nan'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), 'C') AS c
    FROM inv
)
SELECT CAST(COUNT(*) FILTER (WHERE c) AS BIGINT) AS cancelled_lines,
       CAST(COUNT(*) AS BIGINT) AS total_lines,
       COUNT(*) FILTER (WHERE c) * 100.0 / NULLIF(COUNT(*), 0) AS cancelled_pct
FROM flags
