WITH source AS (${source_records}),
tagged AS (
    SELECT 'source' AS tag, record_modified FROM source
    UNION ALL
    SELECT 'staged', record_modified FROM churn_staging
    UNION ALL
    SELECT 'both', record_modified FROM (FROM source INTERSECT FROM churn_staging)
    UNION ALL
    SELECT 'source only', record_modified FROM (FROM source EXCEPT FROM churn_staging)
    UNION ALL
    SELECT 'staged only', record_modified FROM (FROM churn_staging EXCEPT FROM source)
)
SELECT
    record_modified::DATE AS stamp_date,
    count(*) FILTER (tag = 'source') AS source_rows,
    count(*) FILTER (tag = 'staged') AS staged_rows,
    count(*) FILTER (tag = 'both') AS matched,
    count(*) FILTER (tag = 'source only') AS source_only,
    count(*) FILTER (tag = 'staged only') AS staging_only
FROM tagged
GROUP BY ALL
