SELECT page_id, 1 / count(*) OVER () AS page_rank, count(dst) AS out_degree,
       coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbours
FROM $graph_pages LEFT JOIN $link_edges_load ON src = page_id
GROUP BY page_id
