-- Without churn_key, whose order is open.
SELECT customer_key, location_key, service_key, ${measure_columns}, customerid, record_modified
FROM (${fact_staging})
WHERE record_modified > (SELECT watermark FROM (${watermarks}) WHERE table_name = 'fact_churn')
