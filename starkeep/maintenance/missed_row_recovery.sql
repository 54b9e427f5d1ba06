SELECT * FROM (${source_records})
WHERE record_modified <= (SELECT watermark FROM (${watermarks}) WHERE table_name = 'churn_staging')
EXCEPT
SELECT * FROM churn_staging
