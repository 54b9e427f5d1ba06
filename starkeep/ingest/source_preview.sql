SELECT (row_number() OVER ())::INTEGER AS row_no, * EXCLUDE (stamp)
FROM (SELECT record_modified AS stamp, * FROM churn_source ORDER BY ALL DESC LIMIT 10)
