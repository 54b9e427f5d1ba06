WITH matches AS (
    SELECT
        (SELECT count(*) FROM dim_customer AS d WHERE d.customerid = s.customerid AND d.iscurrent)
            AS customer_matches,
        (SELECT count(*) FROM dim_location AS d WHERE d.zip_code = s.zip_code) AS location_matches,
        (SELECT count(*) FROM dim_service AS d WHERE d.customerid = s.customerid) AS service_matches
    FROM churn_staging AS s
)
SELECT *, staged_rows * customer_matches * location_matches * service_matches AS fact_rows
FROM (SELECT *, count(*) AS staged_rows FROM matches GROUP BY ALL)
