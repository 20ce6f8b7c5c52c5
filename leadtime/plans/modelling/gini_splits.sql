-- Every split of every feature, categorical or numeric.
WITH cells AS (
    SELECT dep_del15,
           unnest(['origin', 'dest', 'op_unique_carrier',
                   'crs_dep_time', 'crs_elapsed_time', 'day_of_month', 'distance']) AS feature,
           unnest([origin, dest, op_unique_carrier, NULL, NULL, NULL, NULL]) AS text,
           unnest([NULL, NULL, NULL, crs_dep_time, crs_elapsed_time, day_of_month, distance]) AS number
    FROM $distinct_flights
    WHERE dep_del15 IN (0, 1)
), counts AS (
    SELECT feature, text, number, count(*) FILTER (dep_del15 = 0) AS on_time, count(*) FILTER (dep_del15 = 1) AS late
    FROM cells
    WHERE text IS NOT NULL OR number IS NOT NULL
    GROUP BY ALL
), sides AS (
    SELECT feature, (row_number() OVER rising)::INT AS split_no, text AS last_left,
           (number + lead(number) OVER rising) / 2 AS threshold,
           (sum(on_time) OVER rising)::BIGINT AS left_on_time, (sum(late) OVER rising)::BIGINT AS left_late,
           (sum(on_time) OVER whole)::BIGINT - left_on_time AS right_on_time,
           (sum(late) OVER whole)::BIGINT - left_late AS right_late
    FROM counts
    WINDOW whole AS (PARTITION BY feature), rising AS (PARTITION BY feature ORDER BY number, text)
)
SELECT *, left_on_time + left_late AS left_size, right_on_time + right_late AS right_size,
       1 - pow(left_on_time / left_size, 2) - pow(left_late / left_size, 2) AS left_gini,
       1 - pow(right_on_time / right_size, 2) - pow(right_late / right_size, 2) AS right_gini,
       (left_size * left_gini + right_size * right_gini) / (left_size + right_size) AS impurity
FROM sides
WHERE right_on_time + right_late > 0
