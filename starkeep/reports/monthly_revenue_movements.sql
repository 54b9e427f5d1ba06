WITH priced AS (
    SELECT *, CASE WHEN isfinite(monthlycharges) THEN monthlycharges ELSE 0 END AS revenue
    FROM (${monthly_status})
),
compared AS (
    SELECT *, lag(active, 1, false) OVER months AS was_active, lag(revenue) OVER months AS earlier
    FROM priced
    WINDOW months AS (PARTITION BY customerid ORDER BY month_start)
)
SELECT
    month_start,
    coalesce(sum(revenue) FILTER (active AND NOT was_active), 0) AS gained,
    coalesce(sum(earlier) FILTER (was_active AND NOT active), 0) AS lost,
    coalesce(sum(greatest(revenue - earlier, 0)) FILTER (active AND was_active), 0) AS expansion,
    coalesce(sum(greatest(earlier - revenue, 0)) FILTER (active AND was_active), 0) AS contraction,
    coalesce(sum(revenue) FILTER (active), 0) AS closing_revenue
FROM (${staged_months}) LEFT JOIN compared USING (month_start)
GROUP BY month_start
