-- Each customer's latest staged row.
SELECT * FROM churn_staging
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ${record_order}) = 1
