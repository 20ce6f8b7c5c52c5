-- Every page, dangling ones included.
SELECT src AS page_id FROM $adjacency_lines UNION SELECT dst FROM $link_edges_load
