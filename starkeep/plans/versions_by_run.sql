-- The customer versions that result from loading the rows of `dated`, each on its run_date.
WITH per_run AS (
    SELECT *, (gender, seniorcitizen, partner, dependents) AS tracked FROM dated
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid, run_date ORDER BY ${version_order}) = 1
),
opening AS (
    SELECT * FROM per_run
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customerid ORDER BY run_date)
)
SELECT
    customerid, gender, seniorcitizen, partner, dependents, run_date::VARCHAR AS effectivedate,
    coalesce(lead(run_date) OVER runs, DATE '9999-12-31')::VARCHAR AS enddate,
    lead(run_date) OVER runs IS NULL AS iscurrent
FROM opening
WINDOW runs AS (PARTITION BY customerid ORDER BY run_date)
