-- Every attribute in which a record differs from the customer's previous one.
SELECT
    customerid, record_modified, attribute, lag(new_value) OVER history AS old_value, new_value,
    churn_value
FROM (${one_per_moment}) UNPIVOT INCLUDE NULLS (new_value FOR attribute IN (${account_columns}))
WINDOW history AS (PARTITION BY customerid, attribute ORDER BY record_modified)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
