SELECT
    record_modified::DATE AS stamp_date, state, count(*) AS records,
    count(*) FILTER (churn_value = 1) AS churn_records, avg(churn_score) AS mean_score
FROM churn_source
WHERE record_modified IS NOT NULL
GROUP BY ALL
