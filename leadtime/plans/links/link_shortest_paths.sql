-- Each step carries all pages reached so far, and the search ends with a step that adds none.
WITH RECURSIVE links AS MATERIALIZED $link_edges_load, search (step, page_id, hops) AS (
    SELECT 0, min(src), 0 FROM links
    UNION ALL
    SELECT step + 1, page_id, min(hops)
    FROM (
        SELECT * FROM search
        UNION ALL
        SELECT step, dst, hops + 1 FROM search JOIN links ON src = page_id WHERE hops = step
    )
    WHERE EXISTS (SELECT 1 FROM search s WHERE s.hops = s.step)
    GROUP BY step, page_id
), reached AS (
    SELECT page_id, min(hops) AS hops FROM search GROUP BY page_id
), routes AS (
    SELECT dst AS page_id, hops + 1 AS hops, min(src) AS previous_page_id
    FROM links JOIN reached ON src = reached.page_id
    GROUP BY ALL
)
SELECT page_id, hops, previous_page_id
FROM $graph_pages LEFT JOIN reached USING (page_id) LEFT JOIN routes USING (page_id, hops)
