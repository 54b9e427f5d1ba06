SELECT
    contract, paymentmethod, paperlessbilling, ${churn_measures}, avg(tenure) AS mean_tenure,
    coalesce(sum(charges) FILTER (churn_value = 1), 0) AS lost_charges,
    coalesce(sum(charges) FILTER (churn_value IS DISTINCT FROM 1), 0) AS kept_charges
FROM (
    SELECT *, CASE WHEN isfinite(monthlycharges) THEN monthlycharges END AS charges
    FROM (${latest_records})
)
GROUP BY ALL
