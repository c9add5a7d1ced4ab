-- Lines removed per rule in order, the total removed and the lines left.
WITH l AS (
-- include: classified_lines
),
rules(rule_order, step) AS (
    VALUES (1, 'invalid_date'), (2, 'nonpositive_price'), (3, 'zero_quantity'),
           (4, 'system_code'), (5, 'blank_description')
),
n AS (SELECT COUNT(*) AS total, COUNT(rule) AS removed FROM l),
counts AS (
    SELECT r.rule_order, r.step, COUNT(l.rule) AS lines
    FROM rules r LEFT JOIN l ON l.rule = r.step
    GROUP BY r.rule_order, r.step
    UNION ALL SELECT 6, 'removed_total', removed FROM n
    UNION ALL SELECT 7, 'remaining', total - removed FROM n
)
SELECT CAST(rule_order AS INTEGER) AS rule_order, step, CAST(lines AS BIGINT) AS lines,
       lines * 100.0 / NULLIF((SELECT total FROM n), 0) AS pct_of_input
FROM counts
