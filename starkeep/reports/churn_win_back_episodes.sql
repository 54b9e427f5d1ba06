WITH numbered AS (
    SELECT
        *, sum(1 - churn_value) OVER history AS spell,
        lead(record_modified) OVER history AS next_stamp,
        lead(contract) OVER history AS next_contract
    FROM (${one_per_moment})
    WHERE churn_value IN (0, 1)
    WINDOW history AS (PARTITION BY customerid ORDER BY record_modified)
)
SELECT
    customerid, row_number() OVER (PARTITION BY customerid ORDER BY spell) AS episode_no,
    min(record_modified) AS churned_at,
    first(churn_reason ORDER BY record_modified) AS churn_reason, count(*) AS records,
    last(next_stamp ORDER BY record_modified) AS returned_at,
    last(next_contract ORDER BY record_modified) AS return_contract
FROM numbered
WHERE churn_value = 1
GROUP BY customerid, spell
