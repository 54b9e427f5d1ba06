WITH RECURSIVE latest AS (${latest_records}),
held AS (
    SELECT customerid, churn_value, service
    FROM latest UNPIVOT (answer FOR service IN (
        phoneservice, multiplelines, onlinesecurity, onlinebackup, deviceprotection, techsupport,
        streamingtv, streamingmovies
    ))
    WHERE answer = 'Yes'
),
bundles (customerid, churn_value, bundle, last_service, bundle_size) AS (
    SELECT customerid, churn_value, service, service, 1 FROM held
    UNION ALL
    SELECT customerid, held.churn_value, bundle || ',' || service, service, bundle_size + 1
    FROM bundles JOIN held USING (customerid) WHERE service > last_service
)
SELECT
    bundle, bundle_size, count(*) AS customers, count(*) / (SELECT count(*) FROM latest) AS support,
    count(*) FILTER (churn_value = 1) / count(*) AS churn_rate
FROM bundles
GROUP BY bundle, bundle_size
HAVING 20 * count(*) >= (SELECT count(*) FROM latest)
