SELECT * EXCLUDE (churn_value) FROM (${attribute_changes})
