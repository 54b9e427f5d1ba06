SELECT
    customerid, change, customer_key,
    CASE WHEN change = 'changed' THEN differing END AS changed_columns,
    (SELECT count(*) FROM dim_customer AS d WHERE d.customerid = c.customerid) AS stored_versions
FROM (${customer_changes}) AS c
