SELECT (row_number() OVER (ORDER BY out_degree DESC, page_id))::INT AS position, page_id, out_degree,
       avg(out_degree) OVER () AS mean_out_degree
FROM $out_degrees
QUALIFY position <= 10
