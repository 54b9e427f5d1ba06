-- The watermark of each target.
SELECT table_name, coalesce(max(last_load_timestamp), TIMESTAMP '1900-01-01') AS watermark
FROM (
    VALUES ('churn_staging'), ('dim_location'), ('dim_service'), ('dim_customer'), ('fact_churn')
) AS targets (table_name)
LEFT JOIN control_table USING (table_name)
GROUP BY table_name
