WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY cltv DESC, customerid) - 1 AS p, count(*) OVER () AS n
    FROM (${newest_facts}) WHERE cltv IS NOT NULL
)
SELECT
    (10 * p // n + 1)::INTEGER AS decile, ${churn_measures},
    min(cltv) AS min_cltv, max(cltv) AS max_cltv, sum(cltv)::BIGINT AS total_cltv
FROM ranked
GROUP BY ALL
