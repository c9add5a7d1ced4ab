-- Canonical lines of both raw extracts with the extract each came from:
-- typed, normalized, flagged.
-- Text: null -> 'nan', then stripped of the characters Python's str.isspace()
-- accepts; sku upper-cased; description title-cased per run of cased letters.
WITH raw AS (
    SELECT 'retail_lines' AS source, Invoice AS invoice_no, StockCode AS sku, Description AS description,
           Quantity AS quantity, InvoiceDate AS invoice_ts, Price AS unit_price, CustomerID AS customer_id,
           Country AS country
    FROM retail_lines
    UNION ALL
    SELECT 'retail_lines_legacy', InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
           CustomerID, Country
    FROM retail_lines_legacy
),
stripped AS (
    SELECT
        source,
        regexp_replace(coalesce(invoice_no, 'nan'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS invoice_no,
        regexp_replace(coalesce(sku, 'nan'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS sku,
        regexp_replace(coalesce(description, 'nan'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS description,
        regexp_replace(coalesce(country, 'nan'), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS country,
        regexp_replace(quantity, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS quantity,
        regexp_replace(unit_price, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS unit_price,
        regexp_replace(customer_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS customer_id,
        regexp_replace(invoice_ts, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS invoice_ts
    FROM raw
),
typed AS (
    SELECT
        source,
        invoice_no,
        upper(sku) AS sku,
        array_to_string(list_transform(
            regexp_extract_all(description, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
            lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), '') AS description,
        CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(quantity AS DOUBLE) END AS quantity,
        CASE WHEN regexp_full_match(invoice_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_CAST(invoice_ts AS TIMESTAMP)
             WHEN regexp_full_match(invoice_ts, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})')
                 THEN TRY_CAST(regexp_extract(invoice_ts, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})', 3)
                      || '-' || lpad(regexp_extract(invoice_ts, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})', 1), 2, '0')
                      || '-' || lpad(regexp_extract(invoice_ts, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})', 2), 2, '0')
                      || ' ' || lpad(regexp_extract(invoice_ts, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})', 4), 2, '0')
                      || ':' || regexp_extract(invoice_ts, '([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})', 5)
                      || ':00' AS TIMESTAMP)
        END AS invoice_ts,
        CASE WHEN regexp_full_match(unit_price, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(unit_price AS DOUBLE) END AS unit_price,
        CASE WHEN regexp_full_match(customer_id, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(customer_id AS DOUBLE) END AS customer_num,
        country
    FROM stripped
)
SELECT source, invoice_no, sku, description, quantity, invoice_ts, unit_price,
       CASE WHEN customer_num = floor(customer_num) AND abs(customer_num) < 9.2e18
            THEN CAST(customer_num AS BIGINT) END AS customer_id,
       country,
       starts_with(invoice_no, 'C') AS is_cancelled
FROM typed
