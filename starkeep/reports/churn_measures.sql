count(*) AS customers, count(*) FILTER (churn_value = 1) AS churned,
count(*) FILTER (churn_value = 1) / count(*) AS churn_rate
