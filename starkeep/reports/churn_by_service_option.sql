WITH included AS (
    SELECT churn_value, ${service_columns}
    FROM (${newest_facts}) JOIN dim_service USING (service_key)
)
SELECT
    *,
    churn_rate / nullif((SELECT avg((churn_value = 1 IS TRUE)::INTEGER) FROM included), 0) AS lift
FROM (
    SELECT service, option_value, ${churn_measures}
    FROM included UNPIVOT INCLUDE NULLS (option_value FOR service IN (${service_columns}))
    GROUP BY ALL
)
