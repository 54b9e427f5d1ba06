-- Without churn_key, whose order is open.
WITH marks AS (${watermarks}),
staged AS (
    SELECT * FROM churn_staging
    UNION ALL
    SELECT * FROM (${extracted_records})
    WHERE record_modified > (SELECT watermark FROM marks WHERE table_name = 'churn_staging')
),
pending AS (SELECT * FROM staged JOIN marks ON record_modified > watermark),
places AS (
    SELECT (${location_columns}) AS place FROM dim_location
    UNION
    SELECT (${location_columns}) FROM pending WHERE table_name = 'dim_location'
),
combinations AS (
    SELECT (customerid, ${service_columns}) AS services FROM dim_service
    UNION
    SELECT (customerid, ${service_columns}) FROM pending WHERE table_name = 'dim_service'
),
loaded AS (
    SELECT customerid, gender, seniorcitizen, partner, dependents FROM pending
    WHERE table_name = 'dim_customer'
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ${version_order}) = 1
),
customers AS (
    SELECT * FROM loaded
    UNION ALL
    SELECT customerid, gender, seniorcitizen, partner, dependents
    FROM (${current_versions}) ANTI JOIN loaded USING (customerid)
)
SELECT
    customerid, record_modified, c.gender, c.seniorcitizen, c.partner, c.dependents,
    ${location_columns}, ${service_columns}, ${measure_columns}
FROM pending
JOIN customers AS c USING (customerid)
JOIN places ON place IS NOT DISTINCT FROM (${location_columns})
JOIN combinations ON services IS NOT DISTINCT FROM (customerid, ${service_columns})
WHERE table_name = 'fact_churn'
