WITH feeds AS (
    SELECT true AS feeds_staging, customerid, record_modified FROM churn_source
    UNION ALL
    SELECT false, customerid, record_modified FROM churn_staging
)
SELECT
    table_name, watermark, count(record_modified) AS pending_rows,
    count(DISTINCT customerid) AS pending_customers,
    min(record_modified) AS oldest_pending, max(record_modified) AS newest_pending
FROM (${watermarks})
LEFT JOIN feeds ON feeds_staging = (table_name = 'churn_staging') AND record_modified > watermark
GROUP BY ALL
