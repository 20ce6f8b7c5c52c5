WITH tested AS (
    SELECT *, CASE WHEN cancelled <> 0 THEN 'cancelled'
                   WHEN diverted <> 0 THEN 'diverted'
                   WHEN arr_time IS NULL THEN 'no_arr_time'
                   WHEN tail_num IS NULL THEN 'no_tail_num'
                   WHEN air_time IS NULL OR air_time <= 30 THEN 'short'
                   WHEN dep_delay IS NULL THEN 'no_dep_delay'
                   WHEN arr_delay IS NULL THEN 'no_arr_delay' END AS failure
    FROM $distinct_flights
), judged AS (
    SELECT coalesce(failure, if(
        crs_dep_time < max(crs_dep_time) OVER (PARTITION BY tail_num, fl_date, origin_airport_id, failure),
        'superseded', 'kept')) AS outcome
    FROM tested
), counted AS (
    SELECT outcome, count(*) AS row_count FROM judged GROUP BY outcome
    UNION ALL
    SELECT 'copy', (SELECT count(*) FROM flights) - (SELECT count(*) FROM judged)
)
SELECT outcome, coalesce(row_count, 0) AS row_count, coalesce(row_count, 0) / (SELECT count(*) FROM flights) AS share
FROM unnest(['copy', 'cancelled', 'diverted', 'no_arr_time', 'no_tail_num', 'short', 'no_dep_delay',
             'no_arr_delay', 'superseded', 'kept']) outcomes (outcome)
LEFT JOIN counted USING (outcome)
