-- Lines and units sold and cancelled per known customer, with the rate.
WITH mv AS (
    SELECT customer_id, quantity, TRUE AS from_sales FROM sales_ledger WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, quantity, FALSE FROM cancel_ledger WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       CAST(COUNT(*) FILTER (WHERE from_sales) AS BIGINT) AS sales_lines,
       CAST(COUNT(*) FILTER (WHERE NOT from_sales) AS BIGINT) AS cancel_lines,
       COALESCE(SUM(quantity) FILTER (WHERE from_sales), 0) AS units_sold,
       COALESCE(SUM(ABS(quantity)) FILTER (WHERE NOT from_sales), 0) AS units_cancelled,
       COALESCE(SUM(ABS(quantity)) FILTER (WHERE NOT from_sales), 0) * 100.0
           / NULLIF(COALESCE(SUM(quantity) FILTER (WHERE from_sales), 0), 0) AS cancel_rate_pct
FROM mv GROUP BY customer_id
