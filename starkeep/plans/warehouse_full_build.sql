-- Without the four keys, whose order is open.
WITH staged AS (SELECT * FROM (${staging_full_load})),
customers AS (
    SELECT customerid, gender, seniorcitizen, partner, dependents FROM staged
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ${version_order}) = 1
)
SELECT
    customerid, record_modified, c.gender, c.seniorcitizen, c.partner, c.dependents,
    ${location_columns}, ${service_columns}, ${measure_columns}
FROM staged JOIN customers AS c USING (customerid)
