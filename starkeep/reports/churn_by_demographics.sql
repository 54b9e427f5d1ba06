SELECT
    coalesce(nullif(concat_ws(',',
        CASE grouping(gender) WHEN 0 THEN 'gender' END,
        CASE grouping(seniorcitizen) WHEN 0 THEN 'seniorcitizen' END,
        CASE grouping(partner) WHEN 0 THEN 'partner' END,
        CASE grouping(dependents) WHEN 0 THEN 'dependents' END
    ), ''), 'all') AS grouped_by,
    gender, seniorcitizen, partner, dependents, ${churn_measures}, avg(churn_score) AS mean_score
FROM (${newest_facts})
GROUP BY CUBE (gender, seniorcitizen, partner, dependents)
HAVING count(*) > 0
