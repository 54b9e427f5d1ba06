WITH reasons AS (
    SELECT
        country, state,
        translate(
            trim(churn_reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS reason,
        count(*) AS customers,
        sum(count(*)) OVER (PARTITION BY country, state) AS everyone
    FROM (${newest_facts}) LEFT JOIN dim_location USING (location_key)
    WHERE churn_value = 1
    GROUP BY country, state, reason
)
SELECT
    country, state,
    (row_number() OVER (place ORDER BY customers DESC, reason))::INTEGER AS reason_rank,
    reason, customers, customers / everyone AS share
FROM reasons
WHERE reason <> ''
WINDOW place AS (PARTITION BY country, state)
QUALIFY reason_rank <= 5
