SELECT * REPLACE (
    effectivedate::VARCHAR AS effectivedate, '2025-01-01' AS enddate, false AS iscurrent
)
FROM (SELECT * FROM dim_customer WHERE iscurrent AND customerid IS NOT NULL)
ANTI JOIN churn_source USING (customerid)
