SELECT
    state, contract, count(*) AS records, count(*) FILTER (churn_value = 1) AS churn_records,
    avg(churn_score) AS mean_score, max(record_modified) AS last_modified
FROM (SELECT * FROM churn_staging UNION ALL SELECT * FROM (${unstaged_changes}))
GROUP BY ALL
