SELECT
    country, state, city,
    (row_number() OVER (
        PARTITION BY country, state, city ORDER BY cltv::HUGEINT * churn_score DESC, customerid
    ))::INTEGER AS call_rank,
    customerid, churn_score, cltv, cltv::HUGEINT * churn_score / 100 AS value_at_risk
FROM (${newest_facts}) LEFT JOIN dim_location USING (location_key)
WHERE churn_value = 0 AND churn_score IS NOT NULL AND cltv IS NOT NULL
QUALIFY call_rank <= 10
