WITH places AS (
    SELECT location_key, max(location_key) OVER (PARTITION BY ${location_columns}) AS survivor
    FROM dim_location
),
services AS (
    SELECT
        service_key, max(service_key) OVER (PARTITION BY customerid, ${service_columns}) AS survivor
    FROM dim_service
)
SELECT
    churn_key,
    coalesce(p.survivor, f.location_key) AS location_key,
    coalesce(s.survivor, f.service_key) AS service_key,
    (p.survivor <> f.location_key OR s.survivor <> f.service_key) IS TRUE AS rekeyed
FROM fact_churn AS f
LEFT JOIN places AS p USING (location_key)
LEFT JOIN services AS s USING (service_key)
