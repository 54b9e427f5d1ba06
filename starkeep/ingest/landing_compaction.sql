SELECT
    * EXCLUDE (batch_id), count(*) AS copies,
    min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM churn_landing
GROUP BY ALL
