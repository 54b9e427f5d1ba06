WITH RECURSIVE places AS MATERIALIZED (
    SELECT row_number() OVER () AS id, *
    FROM (SELECT DISTINCT ${location_columns} FROM churn_staging)
),
links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM places AS a JOIN places AS b USING (zip_code)
    UNION
    SELECT a.id, b.id FROM places AS a JOIN places AS b USING (latitude, longitude)
),
reachable (origin, id) AS (
    SELECT id, id FROM places
    UNION
    SELECT origin, there FROM reachable JOIN links ON here = id
),
grouped AS (
    SELECT origin AS id, min(zip_code) AS group_zip, count(*) AS group_size
    FROM reachable JOIN places USING (id) GROUP BY origin
)
SELECT * EXCLUDE (id) FROM places JOIN grouped USING (id)
