SELECT churn_key, 'customer_key' AS key_column, customer_key AS missing_key
FROM fact_churn ANTI JOIN dim_customer USING (customer_key) WHERE customer_key IS NOT NULL
UNION ALL
SELECT churn_key, 'location_key', location_key
FROM fact_churn ANTI JOIN dim_location USING (location_key) WHERE location_key IS NOT NULL
UNION ALL
SELECT churn_key, 'service_key', service_key
FROM fact_churn ANTI JOIN dim_service USING (service_key) WHERE service_key IS NOT NULL
