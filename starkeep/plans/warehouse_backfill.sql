-- Without churn_key, whose order within a run is open.
WITH dated AS (
    SELECT *, CASE
        WHEN record_modified <= TIMESTAMP '2024-05-01' THEN DATE '2024-05-01'
        WHEN record_modified <= TIMESTAMP '2024-09-01' THEN DATE '2024-09-01'
        ELSE DATE '2025-01-01'
    END AS run_date
    FROM (${extracted_records})
    WHERE record_modified > TIMESTAMP '1900-01-01' AND record_modified <= TIMESTAMP '2025-01-01'
)
SELECT
    customerid, record_modified, v.gender, v.seniorcitizen, v.partner, v.dependents,
    ${location_columns}, ${service_columns}, ${measure_columns}, effectivedate, enddate, iscurrent
FROM dated JOIN (${versions_by_run}) AS v USING (customerid)
WHERE effectivedate::DATE <= run_date AND run_date < enddate::DATE
