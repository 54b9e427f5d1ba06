SELECT
    CASE grouping(country, state, city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'all'
    END AS geo_level,
    country, state, city, ${churn_measures},
    coalesce(sum(cltv) FILTER (churn_value = 1), 0)::BIGINT AS lost_cltv
FROM (${newest_facts}) LEFT JOIN dim_location USING (location_key)
GROUP BY ROLLUP (country, state, city)
HAVING count(*) > 0
