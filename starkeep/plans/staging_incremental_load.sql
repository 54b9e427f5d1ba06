SELECT * FROM (${staging_full_load})
WHERE record_modified > (SELECT watermark FROM (${watermarks}) WHERE table_name = 'churn_staging')
