SELECT DISTINCT date_trunc('month', record_modified)::DATE AS month_start FROM churn_staging
