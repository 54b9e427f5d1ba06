-- One staged row per customer and stamp.
SELECT * FROM churn_staging
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid, record_modified ORDER BY ${record_order}) = 1
