WITH stamped AS (
    SELECT batch_id, customerid, try_cast(trim(raw_value) AS TIMESTAMP) AS record_modified
    FROM (SELECT batch_id, customerid, record_modified AS raw_value FROM churn_landing)
    WHERE ${is_stamp}
),
compared AS (
    SELECT
        *,
        (SELECT max(e.record_modified) FROM stamped AS e WHERE e.batch_id < s.batch_id)
            AS watermark,
        min(batch_id) OVER (PARTITION BY customerid, record_modified) < batch_id AS resent
    FROM stamped AS s
)
SELECT * FROM compared WHERE record_modified <= watermark
