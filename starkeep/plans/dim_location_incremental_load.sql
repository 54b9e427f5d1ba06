-- Without location_key, whose order is open for the added rows.
SELECT location_key AS stored_key, ${location_columns} FROM dim_location
UNION ALL
SELECT NULL, * FROM (
    SELECT ${location_columns} FROM (${pending_records}) WHERE table_name = 'dim_location'
    EXCEPT
    SELECT ${location_columns} FROM dim_location
)
