-- Without location_key, whose order is open.
SELECT DISTINCT ${location_columns} FROM churn_staging
