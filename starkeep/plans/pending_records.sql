-- The staged rows that each target, named in table_name, has yet to load.
SELECT * FROM churn_staging JOIN (${watermarks}) ON record_modified > watermark
