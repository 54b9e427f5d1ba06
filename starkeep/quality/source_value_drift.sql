WITH records AS (
    SELECT NULL::DATE AS month_start, * FROM churn_staging
    UNION ALL
    SELECT date_trunc('month', record_modified)::DATE, * EXCLUDE (entry_channel) FROM churn_source
    WHERE record_modified > (
        SELECT watermark FROM (${watermarks}) WHERE table_name = 'churn_staging')
), numbers AS (
    FROM (
        SELECT month_start,
            COLUMNS('^(count|.*itude|tenure|.*charges|churn_value|churn_score|cltv)$')::DOUBLE
        FROM records
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (month_start)))
), texts AS (
    FROM (
        SELECT month_start, country, state, city, zip_code::VARCHAR AS zip_code, gender,
            seniorcitizen, partner, dependents, ${service_columns}, contract, paperlessbilling,
            paymentmethod, churn_label
        FROM records
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (* EXCLUDE (month_start)))
), deciles AS (
    SELECT column_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (
        SELECT column_name, list(value ORDER BY value) AS sorted
        FROM numbers WHERE month_start IS NULL AND isfinite(value) GROUP BY ALL
    )
), buckets AS (
    SELECT month_start, column_name, value AS bucket FROM texts
    UNION ALL
    SELECT month_start, column_name,
        IF(isfinite(value), coalesce(len([cut FOR cut IN cuts IF cut < value]), 0)::VARCHAR, NULL)
    FROM numbers LEFT JOIN deciles USING (column_name)
), counts AS (
    SELECT month, column_name, count(month_start) AS fresh, count(*) - fresh AS staged
    FROM buckets, (SELECT DISTINCT month_start AS month FROM records WHERE month_start IS NOT NULL)
    WHERE coalesce(month_start, month) = month
    GROUP BY month, column_name, bucket
), shares AS (
    SELECT *, (fresh + 0.5) / sum(fresh + 0.5) OVER cell AS p,
        (staged + 0.5) / sum(staged + 0.5) OVER cell AS q
    FROM counts WINDOW cell AS (PARTITION BY month, column_name)
)
SELECT month AS month_start, column_name, sum(fresh)::BIGINT AS new_rows, count(*) AS buckets,
    sum((p - q) * ln(p / q)) AS psi
FROM shares GROUP BY ALL
