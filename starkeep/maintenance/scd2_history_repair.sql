WITH compared AS (
    SELECT
        *,
        (SELECT count(*) FROM fact_churn AS f WHERE f.customer_key = d.customer_key) AS own_facts,
        (gender, seniorcitizen, partner, dependents)
            IS DISTINCT FROM lag((gender, seniorcitizen, partner, dependents)) OVER history AS opens
    FROM dim_customer AS d
    WHERE customerid IS NOT NULL
    WINDOW history AS (PARTITION BY customerid ORDER BY effectivedate, customer_key)
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (
        PARTITION BY customerid ORDER BY effectivedate, customer_key
    ) AS run
    FROM compared
),
survivors AS (
    SELECT *, count(*) OVER same AS merged_rows, (sum(own_facts) OVER same)::BIGINT AS facts
    FROM numbered
    WINDOW same AS (PARTITION BY customerid, run)
    QUALIFY opens
)
SELECT
    customer_key, customerid, gender, seniorcitizen, partner, dependents,
    effectivedate::VARCHAR AS effectivedate,
    coalesce(lead(effectivedate) OVER runs, DATE '9999-12-31')::VARCHAR AS enddate,
    lead(effectivedate) OVER runs IS NULL AS iscurrent, merged_rows, facts
FROM survivors
WINDOW runs AS (PARTITION BY customerid ORDER BY run)
