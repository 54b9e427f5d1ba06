churn_label, churn_value, churn_score, cltv, churn_reason
