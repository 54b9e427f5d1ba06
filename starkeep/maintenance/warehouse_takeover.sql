WITH places AS (
    SELECT location_key, max(location_key) OVER (PARTITION BY ${location_columns}) AS place
    FROM dim_location
), services AS (
    SELECT service_key,
        max(service_key) OVER (PARTITION BY customerid, ${service_columns}) AS service
    FROM dim_service
), compared AS (
    SELECT *, customerid IS NULL OR (gender, seniorcitizen, partner, dependents) IS DISTINCT FROM
        lag((gender, seniorcitizen, partner, dependents))
        OVER (PARTITION BY customerid ORDER BY effectivedate, customer_key) AS survives
    FROM dim_customer
), versions AS (
    SELECT customer_key, last_value(IF(survives, customer_key, NULL) IGNORE NULLS)
        OVER (PARTITION BY customerid ORDER BY effectivedate, customer_key) AS version
    FROM compared
), survivors AS (
    SELECT customer_key AS version, customerid, effectivedate,
        IF(customerid IS NULL, enddate,
            coalesce(lead(effectivedate) OVER history, DATE '9999-12-31')) AS enddate,
        IF(customerid IS NULL, iscurrent, lead(customer_key) OVER history IS NULL) AS iscurrent
    FROM compared WHERE survives
    WINDOW history AS (PARTITION BY customerid ORDER BY effectivedate, customer_key)
)
SELECT churn_key, version AS customer_key, place AS location_key, service AS service_key,
    ${measure_columns}, customerid, effectivedate::VARCHAR AS effectivedate,
    enddate::VARCHAR AS enddate, iscurrent
FROM (${fact_deduplication})
LEFT JOIN places USING (location_key)
LEFT JOIN services USING (service_key)
LEFT JOIN versions USING (customer_key)
LEFT JOIN survivors USING (version)
