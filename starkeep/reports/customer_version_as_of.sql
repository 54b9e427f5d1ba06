SELECT s.customerid, record_modified, customer_key, gender, seniorcitizen, partner, dependents
FROM (
    SELECT customerid, record_modified, (
        SELECT max(customer_key) FROM dim_customer AS d
        WHERE d.customerid = r.customerid
            AND effectivedate <= record_modified::DATE AND record_modified::DATE < enddate
    ) AS customer_key
    FROM churn_staging AS r
) AS s
LEFT JOIN dim_customer USING (customer_key)
