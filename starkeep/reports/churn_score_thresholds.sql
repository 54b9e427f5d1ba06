WITH scored AS (
    SELECT churn_score, churn_value FROM (${newest_facts})
    WHERE churn_score IS NOT NULL AND churn_value IN (0, 1)
),
cuts AS (SELECT churn_score AS threshold, ${churn_measures} FROM scored GROUP BY ALL)
SELECT
    threshold, customers, churn_rate, count(*) AS flagged, avg(churn_value) AS hit_rate,
    sum(churn_value) / nullif((SELECT sum(churn_value) FROM scored), 0) AS recall,
    sum(1 - churn_value) / nullif((SELECT sum(1 - churn_value) FROM scored), 0) AS false_alarm_rate
FROM cuts JOIN scored ON churn_score >= threshold
GROUP BY threshold, customers, churn_rate
