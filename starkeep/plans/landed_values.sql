-- Every number and stamp of the landing table, and whether staging accepts it.
SELECT *, coalesce(CASE
    WHEN column_name = 'record_modified' THEN ${is_stamp}
    WHEN coalesce(trim(raw_value, ' '), '') = '' THEN true
    WHEN column_name IN ('latitude', 'longitude', 'monthly_charges', 'total_charges')
        THEN ${is_double}
    ELSE ${is_integer}
END, false) AS accepted
FROM (SELECT churn_landing AS landed, * FROM churn_landing)
UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
    "count", zip_code, tenure_months, churn_value, churn_score, cltv,
    latitude, longitude, monthly_charges, total_charges, record_modified
))
