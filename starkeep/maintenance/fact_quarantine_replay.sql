-- Without churn_key, whose order is open.
SELECT customerid, record_modified, ${location_columns}, ${service_columns}, ${measure_columns}
FROM (${pending_records}) ANTI JOIN (${closed_customers}) USING (customerid)
LEFT JOIN (SELECT DISTINCT customerid, true AS has_version FROM dim_customer) USING (customerid)
LEFT JOIN (SELECT DISTINCT (${location_columns}) AS place, true AS has_place FROM dim_location)
    ON place IS NOT DISTINCT FROM (${location_columns})
LEFT JOIN (
    SELECT DISTINCT (customerid, ${service_columns}) AS services, true AS has_services
    FROM dim_service
) ON services IS NOT DISTINCT FROM (customerid, ${service_columns})
WHERE table_name = 'fact_churn' AND customerid IS NOT NULL
    AND (has_place AND has_services AND has_version) IS NULL
