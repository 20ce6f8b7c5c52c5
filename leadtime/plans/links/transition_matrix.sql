SELECT src, dst, 1 / count(*) OVER source AS plain_p, weight / sum(weight) OVER source AS weighted_p
FROM $link_edges_load
WINDOW source AS (PARTITION BY src)
