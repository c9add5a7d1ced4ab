-- Once every sales line has arrived: lines, units and revenue per hour of
-- invoice wall time.
SELECT date_trunc('hour', invoice_ts) AS window_start, CAST(COUNT(*) AS BIGINT) AS lines,
       COALESCE(SUM(quantity), 0) AS units, COALESCE(SUM(line_value), 0) AS revenue
FROM sales_ledger GROUP BY 1
