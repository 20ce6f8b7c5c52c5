SELECT src, split_part(entry, ''': ', 1)::BIGINT AS dst, sum(split_part(entry, ''': ', 2)::BIGINT)::BIGINT AS weight
FROM (SELECT src, unnest(entries) AS entry FROM $adjacency_lines)
GROUP BY 1, 2
