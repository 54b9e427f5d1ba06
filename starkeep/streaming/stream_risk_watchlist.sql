SELECT
    customerid, record_modified, churn_score, cltv,
    max(churn_score) OVER (PARTITION BY customerid) AS peak_score
FROM churn_source
WHERE customerid IS NOT NULL AND record_modified IS NOT NULL
QUALIFY churn_value = 0 AND churn_score >= 60 AND row_number() OVER (
    PARTITION BY customerid
    ORDER BY record_modified DESC, churn_value DESC, churn_score DESC, cltv DESC
) = 1
