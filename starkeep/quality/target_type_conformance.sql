WITH narrowed AS (
    SELECT
        churn_staging AS staged, record_modified,
        try_cast(COLUMNS('^(zip_code|churn_value|churn_score|cltv)$') AS INTEGER),
        CASE WHEN length(COLUMNS('^(customerid|country|state|city|churn_reason)$')) <= 255
            THEN COLUMNS('^(customerid|country|state|city|churn_reason)$') END,
        list_filter([COLUMNS([
            'gender', 'seniorcitizen', 'partner', 'dependents', 'phoneservice', 'multiplelines',
            'internetservice', 'onlinesecurity', 'onlinebackup', 'deviceprotection', 'techsupport',
            'streamingtv', 'streamingmovies', 'churn_label'
        ])], lambda text: length(text) <= 50)[1]
    FROM churn_staging
)
SELECT
    customerid, record_modified, country, state, city, zip_code, gender, seniorcitizen, partner,
    dependents, ${service_columns}, ${measure_columns},
    coalesce(array_to_string(list_sort(list_filter(
        json_keys(after), lambda name: (after ->> name) IS NULL AND (before ->> name) IS NOT NULL
    )), ','), '') AS misfits
FROM (SELECT *, to_json(staged) AS before, to_json(narrowed) AS after FROM narrowed)
