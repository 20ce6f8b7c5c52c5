-- Lists which linking pages reach one another, and so suits small graphs only.
WITH RECURSIVE links AS MATERIALIZED $link_edges_load, onward AS MATERIALIZED (
    SELECT src, dst FROM links WHERE dst IN (SELECT src FROM links)
), reaches (src, dst) AS (
    SELECT page_id, page_id FROM $graph_pages
    UNION
    SELECT reaches.src, onward.dst FROM reaches JOIN onward ON reaches.dst = onward.src
), members AS MATERIALIZED (
    SELECT there.src AS page_id, min(there.dst) AS component_id, count(*) AS component_pages
    FROM reaches there JOIN reaches back ON there.src = back.dst AND there.dst = back.src
    GROUP BY 1
), leaking AS (
    SELECT a.component_id
    FROM links JOIN members a ON src = a.page_id JOIN members b ON dst = b.page_id
    WHERE a.component_id != b.component_id
)
SELECT *, component_id NOT IN (SELECT * FROM leaking) AS is_closed FROM members
