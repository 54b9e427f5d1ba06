-- Without churn_key, whose order is open.
SELECT customerid, record_modified, ${location_columns}, ${service_columns}, ${measure_columns}
FROM (${missed_row_recovery}) ANTI JOIN (${closed_customers}) USING (customerid)
WHERE customerid IS NOT NULL
    AND record_modified <= (SELECT watermark FROM (${watermarks}) WHERE table_name = 'fact_churn')
