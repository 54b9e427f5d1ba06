WITH keys (table_name, key_kind, parts) AS (
    SELECT 'control_table', 'primary', [table_name] FROM control_table
    UNION ALL
    SELECT 'dim_location', 'primary', [location_key::VARCHAR] FROM dim_location
    UNION ALL
    SELECT 'dim_service', 'primary', [service_key::VARCHAR] FROM dim_service
    UNION ALL
    SELECT 'dim_customer', 'primary', [customer_key::VARCHAR] FROM dim_customer
    UNION ALL
    SELECT 'fact_churn', 'primary', [churn_key::VARCHAR] FROM fact_churn
    UNION ALL
    SELECT 'dim_location', 'natural', [
        country, state, city, zip_code::VARCHAR, (latitude + 0)::VARCHAR, (longitude + 0)::VARCHAR
    ] FROM dim_location
    UNION ALL
    SELECT 'dim_service', 'natural', [customerid, ${service_columns}] FROM dim_service
    UNION ALL
    SELECT 'dim_customer', 'natural', [customerid] FROM dim_customer WHERE iscurrent
    UNION ALL
    SELECT 'churn_staging', 'natural', [customerid, record_modified::VARCHAR] FROM churn_staging
),
checks (table_name, key_kind) AS (
    SELECT unnest(['control_table', 'dim_location', 'dim_service', 'dim_customer', 'fact_churn']),
        'primary'
    UNION ALL
    SELECT unnest(['dim_location', 'dim_service', 'dim_customer', 'churn_staging']), 'natural'
),
counted AS (SELECT *, count(*) AS n FROM keys GROUP BY ALL)
SELECT
    table_name, key_kind, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (list_count(parts) < len(parts)), 0)::BIGINT AS null_rows,
    count(*) FILTER (n > 1) AS repeated_keys, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows
FROM checks LEFT JOIN counted USING (table_name, key_kind)
GROUP BY ALL
