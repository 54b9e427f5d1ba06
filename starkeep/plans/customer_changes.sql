-- Each newly staged customer's latest attributes, compared with their current version.
WITH latest AS (
    SELECT * FROM (${pending_records})
    WHERE table_name = 'dim_customer' AND customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ${version_order}) = 1
)
SELECT
    customerid, l.gender, l.seniorcitizen, l.partner, l.dependents, customer_key,
    concat_ws(',',
        CASE WHEN l.gender IS DISTINCT FROM v.gender THEN 'gender' END,
        CASE WHEN l.seniorcitizen IS DISTINCT FROM v.seniorcitizen THEN 'seniorcitizen' END,
        CASE WHEN l.partner IS DISTINCT FROM v.partner THEN 'partner' END,
        CASE WHEN l.dependents IS DISTINCT FROM v.dependents THEN 'dependents' END
    ) AS differing,
    CASE
        WHEN customer_key IS NULL THEN 'new' WHEN differing = '' THEN 'unchanged' ELSE 'changed'
    END AS change
FROM latest AS l LEFT JOIN (${current_versions}) AS v USING (customerid)
