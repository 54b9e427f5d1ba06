WITH moments AS (
    SELECT *, (gender, seniorcitizen, partner, dependents) AS tracked
    FROM (${source_records})
    WHERE customerid IS NOT NULL AND record_modified IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customerid, record_modified ORDER BY ${version_order}
    ) = 1
),
opening AS (
    SELECT * FROM moments
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY customerid ORDER BY record_modified
    )
)
SELECT
    customerid, record_modified AS valid_from,
    lead(record_modified) OVER (PARTITION BY customerid ORDER BY record_modified) AS valid_to,
    gender, seniorcitizen, partner, dependents, valid_to IS NULL AS iscurrent
FROM opening
