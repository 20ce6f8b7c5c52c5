WITH input AS $model_input_table, categories AS (
    SELECT flight_key, split, unnest(range(6)) AS block,
           unnest([origin, dest, op_unique_carrier, month::VARCHAR, day_of_week::VARCHAR,
                   previous_flight_origin_airport_id::VARCHAR]) AS level
    FROM input
), positions AS (
    SELECT block, level, row_number() OVER (ORDER BY block, count(*) DESC, level) - 1 AS position
    FROM categories
    WHERE split = 'train'
    GROUP BY block, level
), numbers AS (
    SELECT flight_key, split, unnest(range(15)) AS place,
           unnest(list_value(*COLUMNS('day_of_month|dep_minute_of_day|.*_log'))) AS value
    FROM input
), deviations AS (
    SELECT place, stddev_samp(value) AS deviation FROM numbers WHERE split = 'train'
    GROUP BY place HAVING min(value) < max(value)
)
SELECT flight_key, position::INT AS position, 1::DOUBLE AS value FROM categories JOIN positions USING (block, level)
UNION ALL
SELECT flight_key, (place + (SELECT count(*) FROM positions))::INT, value / deviation
FROM numbers JOIN deviations USING (place)
WHERE value <> 0
