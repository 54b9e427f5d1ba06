-- Without customer_key, whose order is open.
WITH dated AS (SELECT *, record_modified::DATE + 1 AS run_date FROM churn_staging)
SELECT * FROM (${versions_by_run})
