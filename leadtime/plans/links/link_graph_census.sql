SELECT (SELECT count(*) FROM link_lines) AS line_count,
       (SELECT count(*) FROM link_lines) - (SELECT count(*) FROM $adjacency_lines) AS malformed_lines,
       (SELECT count(*) FROM $graph_pages) AS page_count,
       count(DISTINCT src) AS linking_pages,
       (SELECT count(*) FROM $graph_pages) - count(DISTINCT src) AS dangling_pages,
       count(*) AS link_count, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM $link_edges_load
