-- Without churn_key, whose order is open.
SELECT customer_key, location_key, service_key, ${measure_columns}, customerid
FROM (${fact_staging})
