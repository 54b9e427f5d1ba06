-- The distinct landed records whose values are all accepted, typed.
WITH accepted AS (
    SELECT unnest(landed)
    FROM (SELECT landed FROM (${landed_values}) GROUP BY landed HAVING bool_and(accepted))
)
SELECT DISTINCT
    customerid, try_cast("count" AS BIGINT) AS "count", country, state, city,
    try_cast(zip_code AS BIGINT) AS zip_code, try_cast(latitude AS DOUBLE) AS latitude,
    try_cast(longitude AS DOUBLE) AS longitude, gender, senior_citizen AS seniorcitizen, partner,
    dependents, try_cast(tenure_months AS BIGINT) AS tenure, phone_service AS phoneservice,
    multiple_lines AS multiplelines, internet_service AS internetservice,
    online_security AS onlinesecurity, online_backup AS onlinebackup,
    device_protection AS deviceprotection, tech_support AS techsupport, streaming_tv AS streamingtv,
    streaming_movies AS streamingmovies, contract, paperless_billing AS paperlessbilling,
    payment_method AS paymentmethod, try_cast(monthly_charges AS DOUBLE) AS monthlycharges,
    try_cast(total_charges AS DOUBLE) AS totalcharges, churn_label,
    try_cast(churn_value AS BIGINT) AS churn_value, try_cast(churn_score AS BIGINT) AS churn_score,
    try_cast(cltv AS BIGINT) AS cltv, churn_reason,
    try_cast(trim(record_modified) AS TIMESTAMP) AS record_modified
FROM accepted
