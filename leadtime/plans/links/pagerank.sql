WITH RECURSIVE matrix AS MATERIALIZED $transition_matrix, nodes AS MATERIALIZED (
    SELECT page_id, page_id NOT IN (SELECT src FROM matrix) AS is_dangling, count(*) OVER () AS n FROM $graph_pages
), ranks (step, page_id, is_dangling, n, page_rank) AS (
    SELECT 0, page_id, is_dangling, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, page_id, is_dangling, n,
           0.15::DOUBLE / n + 0.85 * (sum(if(is_dangling, page_rank, 0)) OVER () / n + coalesce(inflow, 0))
    FROM ranks
    LEFT JOIN (SELECT dst, sum(page_rank * weighted_p) AS inflow FROM ranks JOIN matrix ON src = page_id GROUP BY dst)
        ON dst = page_id
    WHERE step < 10
)
SELECT page_id, page_rank FROM ranks WHERE step = 10
