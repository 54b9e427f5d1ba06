-- Without customer_key, whose order is open for the added rows.
WITH changes AS (${customer_changes}),
stored AS (
    SELECT d.*, d.iscurrent AND c.change IS NOT DISTINCT FROM 'changed' AS closes
    FROM dim_customer AS d LEFT JOIN changes AS c USING (customerid)
)
SELECT
    customer_key AS stored_key, customerid, gender, seniorcitizen, partner, dependents,
    effectivedate::VARCHAR AS effectivedate,
    CASE WHEN closes THEN '2024-09-01' ELSE enddate::VARCHAR END AS enddate,
    iscurrent AND NOT closes AS iscurrent
FROM stored
UNION ALL
SELECT
    NULL, customerid, gender, seniorcitizen, partner, dependents, '2024-09-01', '9999-12-31', true
FROM changes WHERE change <> 'unchanged'
