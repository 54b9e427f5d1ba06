WITH RECURSIVE observed AS MATERIALIZED (
    SELECT
        CASE WHEN active THEN concat('active:', contract) ELSE 'churned' END AS status,
        lead(status) OVER (PARTITION BY customerid ORDER BY month_start) AS target
    FROM (${monthly_status})
),
chances AS MATERIALIZED (
    SELECT status, target, count(*) / sum(count(*)) OVER (PARTITION BY status) AS chance
    FROM observed WHERE target IS NOT NULL GROUP BY status, target
    UNION ALL
    SELECT status, status, CASE count(target) WHEN 0 THEN 1 ELSE 0 END FROM observed GROUP BY status
),
forecast (months_ahead, status, expected_customers) AS (
    SELECT 0, status, (count(*) - count(target))::DOUBLE FROM observed GROUP BY status
    UNION ALL
    SELECT months_ahead + 1, target, sum(expected_customers * chance)
    FROM forecast JOIN chances USING (status)
    WHERE months_ahead < 12
    GROUP BY months_ahead, target
)
SELECT * FROM forecast
