-- Without the four keys, whose values are open.
SELECT customerid, record_modified, ${location_columns}, ${service_columns}, ${measure_columns}
FROM churn_staging
WHERE customerid IS NOT NULL
