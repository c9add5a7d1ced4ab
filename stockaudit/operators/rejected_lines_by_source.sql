-- Rejected lines per extract, invoice month and first failed rule, with
-- their share of that extract-month's lines.
WITH l AS (
-- include: classified_lines
),
counts AS (
    SELECT source, year, month, rule, COUNT(*) AS n FROM l GROUP BY ALL
),
shares AS (
    SELECT *, SUM(n) OVER (PARTITION BY source, year, month) AS month_lines FROM counts
)
SELECT source, year, month, rule, CAST(n AS BIGINT) AS lines, CAST(month_lines AS BIGINT) AS month_lines,
       n * 100.0 / month_lines AS pct_of_month
FROM shares WHERE rule IS NOT NULL
