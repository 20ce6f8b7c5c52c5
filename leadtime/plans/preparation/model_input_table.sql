SELECT flight_key, if(year < 2019, 'train', 'test') AS split, dep_del15, crs_dep_datetime_utc,
       origin, dest, op_unique_carrier, month, day_of_week,
       coalesce(previous_flight_origin_airport_id, -1) AS previous_flight_origin_airport_id,
       day_of_month, dep_minute_of_day,
       coalesce(COLUMNS('.*[a-z]_log'), avg(if(year < 2019, COLUMNS('.*[a-z]_log'), NULL)) OVER (), 0),
       coalesce(previous_flight_dep_delay_new_2_log, 0) AS previous_flight_dep_delay_new_2_log
FROM $flight_feature_table
WHERE dep_del15 IN (0, 1) AND year <= 2019
