WITH cells AS (
    SELECT column_name, description, kind, is_missing, if(kind = 'numerical', value, NULL) AS value
    FROM flight_dictionary JOIN $flight_cells USING (column_name)
    WHERE kind IS NOT NULL
)
SELECT column_name, description, kind, round(avg(value), 4) AS mean_value,
       round(min(value), 4) AS min_value, round(max(value), 4) AS max_value,
       round(var_samp(value), 4) AS variance, round(stddev_samp(value), 4) AS std_dev,
       ((20000 * count(*) FILTER (is_missing) + count(*)) // (2 * count(*))) / 100 AS null_percent
FROM cells
GROUP BY column_name, description, kind
