SELECT
    batch_id, customerid, column_name, raw_value,
    CASE WHEN coalesce(trim(raw_value, ' '), '') = '' THEN 'missing' ELSE 'unparsable' END AS reason
FROM (${landed_values})
WHERE NOT accepted
