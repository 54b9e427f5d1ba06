WITH RECURSIVE cells AS (
    SELECT floor(10 * latitude)::BIGINT AS cell_y, floor(10 * longitude)::BIGINT AS cell_x,
        ${churn_measures}
    FROM (${latest_records})
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
),
hot AS MATERIALIZED (
    SELECT *, [cell_y, cell_x] AS cell FROM cells
    QUALIFY churned * sum(customers) OVER () > customers * sum(churned) OVER ()
),
touching AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there
    FROM hot AS a JOIN hot AS b
        ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
        AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1
),
reachable (origin, cell) AS (
    SELECT cell, cell FROM hot
    UNION
    SELECT origin, there FROM reachable JOIN touching ON here = cell
),
regions AS (
    SELECT
        origin, min(cell)[1] AS region_y, min(cell)[2] AS region_x, count(*) AS region_cells,
        sum(churned)::BIGINT AS region_churned
    FROM reachable JOIN hot USING (cell)
    GROUP BY origin
)
SELECT cell_y, cell_x, customers, churned, region_y, region_x, region_cells, region_churned
FROM hot JOIN regions ON origin = cell
