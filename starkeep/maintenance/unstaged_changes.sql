-- The source records past staging's watermark.
SELECT * FROM (${source_records})
WHERE record_modified > (SELECT watermark FROM (${watermarks}) WHERE table_name = 'churn_staging')
