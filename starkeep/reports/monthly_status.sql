-- Each customer's status in every month from their first on.
SELECT *, churn_value IS DISTINCT FROM 1 AS active
FROM churn_staging JOIN (${staged_months}) ON date_trunc('month', record_modified) <= month_start
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerid, month_start ORDER BY ${record_order}) = 1
