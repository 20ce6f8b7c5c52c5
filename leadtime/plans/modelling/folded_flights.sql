-- The labelled flights of the training years with their folds.
WITH ranked AS (
    SELECT flight_key, crs_dep_datetime_utc, dep_del15,
           100 * (rank() OVER (ORDER BY crs_dep_datetime_utc) - 1) // greatest(count(*) OVER () - 1, 1) AS whole_percent
    FROM $timed_flights
    WHERE year < 2019 AND dep_del15 IN (0, 1)
)
SELECT * EXCLUDE (whole_percent),
       least(19, whole_percent // 10 * 2 + (whole_percent % 10 >= 7)::INT)::INT AS fold_number
FROM ranked
