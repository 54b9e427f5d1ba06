WITH homes AS (
    SELECT * FROM (${latest_records}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
centres AS (SELECT * FROM dim_location WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
SELECT
    location_key, count(customerid) AS customers, count(*) FILTER (churn_value = 1) AS churned,
    churned / nullif(customers, 0) AS churn_rate
FROM centres AS c
LEFT JOIN homes AS h
    ON h.latitude BETWEEN c.latitude - 0.1 AND c.latitude + 0.1
    AND 2 * 6371 * asin(least(1, sqrt(
        sin(radians(h.latitude - c.latitude) / 2) ^ 2
        + cos(radians(h.latitude)) * cos(radians(c.latitude))
            * sin(radians(h.longitude - c.longitude) / 2) ^ 2
    ))) <= 10
GROUP BY location_key
