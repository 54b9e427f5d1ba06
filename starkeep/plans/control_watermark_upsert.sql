WITH stored AS (
    SELECT table_name, max(last_load_timestamp) AS previous FROM control_table GROUP BY table_name
),
feeds AS (
    SELECT *, CASE table_name
        WHEN 'churn_staging' THEN (SELECT max(record_modified) FROM churn_source)
        ELSE (SELECT max(record_modified) FROM churn_staging)
    END AS feed_end
    FROM (${watermarks})
)
SELECT
    table_name, previous,
    CASE WHEN feed_end > watermark THEN feed_end ELSE previous END AS last_load_timestamp
FROM stored FULL JOIN feeds USING (table_name)
