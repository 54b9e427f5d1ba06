-- The source rows under their staging names.
(SELECT * FROM churn_staging LIMIT 0)
UNION ALL
SELECT * EXCLUDE (entry_channel) FROM churn_source
