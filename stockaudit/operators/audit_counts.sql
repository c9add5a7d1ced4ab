-- Number of anomaly rows and of negative-balance pairs.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM (
-- include: demand_anomalies
)) AS anomalies,
(SELECT CAST(COUNT(*) AS BIGINT) FROM (
-- include: negative_balances
)) AS negative_balances
