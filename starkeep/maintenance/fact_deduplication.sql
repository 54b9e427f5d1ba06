WITH places AS (
    SELECT location_key, max(location_key) OVER (PARTITION BY ${location_columns}) AS place
    FROM dim_location
), counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY location_key, customer_key, service_key, ${measure_columns}) AS repeats
    FROM fact_churn LEFT JOIN places USING (location_key)
)
SELECT churn_key, customer_key, location_key, service_key, ${measure_columns}
FROM counted
QUALIFY place IS NULL OR location_key = first_value(location_key) OVER (
    PARTITION BY place, customer_key, service_key, ${measure_columns}
    ORDER BY repeats DESC, location_key)
