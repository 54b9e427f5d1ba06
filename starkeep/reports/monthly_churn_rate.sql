WITH compared AS (
    SELECT *, lag(active) OVER (PARTITION BY customerid ORDER BY month_start) AS was_active
    FROM (${monthly_status})
)
SELECT
    month_start,
    count(*) FILTER (was_active) AS opening,
    count(*) FILTER (active AND was_active IS NULL) AS joined,
    count(*) FILTER (active AND NOT was_active) AS returned,
    count(*) FILTER (was_active AND NOT active) AS churned,
    count(*) FILTER (active) AS closing,
    churned / nullif(opening, 0) AS churn_rate
FROM (${staged_months}) LEFT JOIN compared USING (month_start)
GROUP BY month_start
