WITH places AS (
    SELECT ${location_columns}, count(*) AS n FROM churn_staging
    WHERE zip_code IS NOT NULL GROUP BY ALL
)
SELECT
    zip_code, count(*) OVER zip AS variants, (sum(n) OVER zip)::BIGINT AS row_count,
    country, state, city, latitude, longitude, n AS prevailing_rows
FROM places
WINDOW zip AS (PARTITION BY zip_code)
QUALIFY variants > 1
    AND row_number() OVER (zip ORDER BY n DESC, country, state, city, latitude, longitude) = 1
