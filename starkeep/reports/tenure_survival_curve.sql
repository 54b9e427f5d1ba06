WITH months AS (
    SELECT
        contract, tenure,
        (sum(count(*)) OVER (PARTITION BY contract ORDER BY tenure DESC))::BIGINT AS at_risk,
        count(*) FILTER (churn_value = 1) AS churned, count(*) FILTER (churn_value = 0) AS censored
    FROM (${latest_records})
    WHERE tenure >= 0 AND churn_value IN (0, 1)
    GROUP BY contract, tenure
)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY contract ORDER BY tenure) AS survival
FROM months
