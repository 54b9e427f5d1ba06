WITH dated AS (
    SELECT *, CASE
        WHEN record_modified <= TIMESTAMP '2024-09-01' THEN DATE '2024-09-01' ELSE DATE '2025-01-01'
    END AS run_date
    FROM (${extracted_records})
    WHERE record_modified > TIMESTAMP '1900-01-01'
),
sizes (table_name, row_count) AS (
    SELECT 'churn_staging', count(*) FROM dated
    UNION ALL
    SELECT 'fact_churn', count(customerid) FROM dated
    UNION ALL
    SELECT 'dim_location', count(DISTINCT (${location_columns})) FROM dated
    UNION ALL
    SELECT 'dim_service', count(DISTINCT (customerid, ${service_columns})) FROM dated
    WHERE customerid IS NOT NULL
    UNION ALL
    SELECT 'dim_customer', count(*) FROM (${versions_by_run})
)
SELECT
    table_name, row_count,
    CASE WHEN table_name <> 'churn_staging' THEN row_count END AS distinct_keys,
    (SELECT max(record_modified) FROM dated) AS last_load_timestamp
FROM sizes
