WITH spellings AS (
    SELECT
        customerid,
        translate(trim(customerid, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS normal_id,
        count(*) AS row_count
    FROM churn_staging WHERE customerid IS NOT NULL GROUP BY customerid
)
SELECT
    *,
    first_value(customerid) OVER (PARTITION BY normal_id ORDER BY row_count DESC, customerid)
        AS preferred_id
FROM spellings
QUALIFY count(*) OVER (PARTITION BY normal_id) > 1
