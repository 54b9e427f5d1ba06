WITH snapshot AS (${latest_records}),
changes AS (
    SELECT * FROM (${unstaged_changes})
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY ${record_order}) = 1
),
applied AS (
    SELECT c.*, CASE WHEN s.customerid IS NULL THEN 'inserted' ELSE 'updated' END AS outcome
    FROM changes AS c LEFT JOIN snapshot AS s ON s.customerid = c.customerid
    WHERE s.customerid IS NULL OR c.record_modified > s.record_modified
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM snapshot ANTI JOIN applied USING (customerid)
