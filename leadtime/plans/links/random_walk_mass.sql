WITH RECURSIVE matrix AS MATERIALIZED $transition_matrix, walk (step, page_id, mass) AS (
    SELECT 0, min(src), 1::DOUBLE FROM matrix
    UNION ALL
    SELECT step + 1, dst, sum(mass * plain_p) FROM walk JOIN matrix ON src = page_id WHERE step < 10 GROUP BY step, dst
)
SELECT page_id, coalesce(mass, 0) AS mass
FROM $graph_pages LEFT JOIN (SELECT * FROM walk WHERE step = 10) USING (page_id)
