WITH labelled AS (SELECT * FROM (${latest_records}) WHERE churn_value IN (0, 1)),
attributes AS (
    SELECT column_name AS attribute FROM (DESCRIBE SELECT ${account_columns} FROM churn_staging)
),
cells AS (
    SELECT
        attribute, sum(churn_value) AS gone, sum(1 - churn_value) AS staying,
        count(*) * (SELECT avg(churn_value) FROM labelled) AS expected_gone,
        count(*) * (SELECT avg(1 - churn_value) FROM labelled) AS expected_staying
    FROM labelled UNPIVOT INCLUDE NULLS (category FOR attribute IN (${account_columns}))
    GROUP BY attribute, category
)
SELECT
    attribute, count(gone) AS categories,
    CASE WHEN count(gone) > 1 AND sum(gone) > 0 AND sum(staying) > 0 THEN sum(
        (gone - expected_gone) ^ 2 / expected_gone
        + (staying - expected_staying) ^ 2 / expected_staying
    ) END AS chi_square,
    sqrt(chi_square / sum(gone + staying)) AS cramers_v
FROM attributes LEFT JOIN cells USING (attribute)
GROUP BY attribute
