-- Without service_key, whose order is open for the added rows.
SELECT service_key AS stored_key, customerid, ${service_columns} FROM dim_service
UNION ALL
SELECT NULL, * FROM (
    SELECT customerid, ${service_columns} FROM (${pending_records})
    WHERE table_name = 'dim_service' AND customerid IS NOT NULL
    EXCEPT
    SELECT customerid, ${service_columns} FROM dim_service
)
