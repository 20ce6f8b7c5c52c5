WITH cells AS $feature_cells, pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM cells a JOIN cells b ON a.flight_key = b.flight_key AND a.column_name < b.column_name
)
SELECT column_a, column_b, count(x) AS pair_rows, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM pairs
GROUP BY column_a, column_b
