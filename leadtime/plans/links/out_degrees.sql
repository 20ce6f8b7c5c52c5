-- The pages that have links.
SELECT src AS page_id, count(*) AS out_degree FROM $link_edges_load GROUP BY src
