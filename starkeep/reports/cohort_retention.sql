SELECT
    cohort, month_start, count(*) AS cohort_size, count(*) FILTER (active) AS active_customers,
    active_customers / cohort_size AS retention
FROM (SELECT *, min(month_start) OVER (PARTITION BY customerid) AS cohort FROM (${monthly_status}))
GROUP BY cohort, month_start
