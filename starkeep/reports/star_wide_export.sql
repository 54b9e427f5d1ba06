SELECT
    churn_key, dim_customer.customerid, gender, seniorcitizen, partner, dependents, iscurrent,
    ${location_columns}, ${service_columns}, ${measure_columns}
FROM fact_churn
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_location USING (location_key)
LEFT JOIN dim_service USING (service_key)
