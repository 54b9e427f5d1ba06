-- Every staged row that has all three keys.
SELECT customerid, customer_key, location_key, service_key, ${measure_columns}, record_modified
FROM churn_staging
JOIN (SELECT customerid, customer_key FROM (${current_versions})) USING (customerid)
JOIN (
    SELECT (${location_columns}) AS place, max(location_key) AS location_key
    FROM dim_location GROUP BY ALL
) ON place IS NOT DISTINCT FROM (${location_columns})
JOIN (
    SELECT (customerid, ${service_columns}) AS services, max(service_key) AS service_key
    FROM dim_service GROUP BY ALL
) ON services IS NOT DISTINCT FROM (customerid, ${service_columns})
