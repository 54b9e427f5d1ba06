WITH ranked AS (
    SELECT
        row_number() OVER (ORDER BY record_modified NULLS FIRST, customerid NULLS FIRST) - 1
            AS row_position,
        customerid, record_modified
    FROM churn_source
),
slices AS (
    SELECT i::INTEGER AS slice_no, n * i // 20 AS first_row, n * (i + 1) // 20 AS end_row
    FROM (SELECT count(*) AS n, unnest(range(20)) AS i FROM churn_source)
)
SELECT row_position, slice_no, customerid, record_modified
FROM ranked JOIN slices ON first_row <= row_position AND row_position < end_row
