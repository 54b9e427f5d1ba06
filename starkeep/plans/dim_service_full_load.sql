-- Without service_key, whose order is open.
SELECT customerid, ${service_columns} FROM churn_staging WHERE customerid IS NOT NULL
EXCEPT
SELECT customerid, ${service_columns} FROM dim_service
