WITH in_force AS (
    SELECT *
    FROM dim_customer
    JOIN (SELECT DISTINCT last_day(effectivedate) AS month_end FROM dim_customer)
        ON effectivedate <= month_end AND month_end < enddate
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, month_end ORDER BY customer_key DESC) = 1
)
SELECT month_end, seniorcitizen, partner, dependents, count(*) AS customers
FROM in_force
GROUP BY ALL
