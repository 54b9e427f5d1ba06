SELECT
    customerid, count(*) AS versions, count(*) FILTER (iscurrent) AS current_rows,
    count(*) FILTER (enddate > next_start) AS overlap_count,
    count(*) FILTER (enddate < next_start) AS gap_count,
    count(*) FILTER (enddate < effectivedate) AS inverted_count
FROM (
    SELECT *, lead(effectivedate) OVER (
        PARTITION BY customerid ORDER BY effectivedate, customer_key
    ) AS next_start
    FROM dim_customer WHERE customerid IS NOT NULL
)
GROUP BY customerid
HAVING current_rows <> 1 OR overlap_count > 0 OR gap_count > 0 OR inverted_count > 0
