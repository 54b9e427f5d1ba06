WITH churns AS (SELECT * FROM (${one_per_moment}) WHERE churn_value = 1),
plan_moves AS (
    SELECT *, EXISTS (
        SELECT 1 FROM churns AS c
        WHERE c.customerid = m.customerid AND c.record_modified > m.record_modified
            AND c.record_modified <= m.record_modified + INTERVAL 60 DAY
    ) AS followed
    FROM (${attribute_changes}) AS m
    WHERE churn_value = 0 AND attribute IN ('contract', 'internetservice', 'paymentmethod')
)
SELECT
    attribute, old_value, new_value, count(*) AS moves,
    count(*) FILTER (followed) AS followed_by_churn, followed_by_churn / moves AS churn_rate
FROM plan_moves
GROUP BY attribute, old_value, new_value
