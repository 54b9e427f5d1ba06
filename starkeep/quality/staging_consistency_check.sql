WITH checked AS (
    SELECT
        customerid,
        coalesce(trim(customerid, ' '), '') = '' AS missing_customer,
        (churn_label = 'Yes' AND churn_value = 1 OR churn_label = 'No' AND churn_value = 0)
            IS NOT TRUE AS label_mismatch,
        churn_value = 1 AND coalesce(trim(churn_reason, ' '), '') = '' AS missing_reason,
        churn_score NOT BETWEEN 0 AND 100 AS score_range,
        tenure < 0 OR monthlycharges < 0 OR totalcharges < 0 OR cltv < 0 AS negative_amount,
        abs(latitude) > 90 OR abs(longitude) > 180 AS coordinate_range
    FROM churn_staging
    UNION ALL
    SELECT NULL, false, false, false, false, false, false
)
SELECT
    rule, count(*) FILTER (fails) AS failed_rows,
    count(DISTINCT customerid) FILTER (fails) AS failed_customers
FROM checked UNPIVOT (fails FOR rule IN (COLUMNS(* EXCLUDE (customerid))))
GROUP BY rule
