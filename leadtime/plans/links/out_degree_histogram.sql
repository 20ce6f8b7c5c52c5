WITH degrees AS (
    SELECT out_degree, min(out_degree) OVER () AS min_degree, max(out_degree) OVER () AS max_degree FROM $out_degrees
)
SELECT bin::INT AS bin, min_degree, max_degree,
       count(*) FILTER (bin = if(min_degree = max_degree, 25,
                                 least(49, 50 * (out_degree - min_degree) // (max_degree - min_degree)))) AS page_count
FROM (SELECT *, unnest(range(50)) AS bin FROM degrees)
GROUP BY ALL
