SELECT
    batch_id, count(*) AS row_count, count(DISTINCT record) AS distinct_rows,
    count(DISTINCT customerid) AS customers, count(*) - count(customerid) AS rows_without_customer,
    (sum(count(*)) OVER (ORDER BY batch_id))::BIGINT AS running_rows
FROM (
    SELECT batch_id, customerid, [*COLUMNS(* EXCLUDE (entry_channel, batch_id))] AS record
    FROM churn_landing
)
GROUP BY batch_id
