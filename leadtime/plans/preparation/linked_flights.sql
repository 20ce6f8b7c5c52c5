-- The timed flights with their previous legs.
SELECT *,
       lag(flight_key) OVER legs AS previous_flight_key,
       lag(origin_airport_id) OVER legs AS previous_flight_origin_airport_id,
       lag(dep_delay_new) OVER legs AS previous_flight_dep_delay_new,
       lag(dep_del15) OVER legs AS previous_flight_dep_del15,
       lag(crs_elapsed_time) OVER legs AS previous_flight_crs_elapsed_time,
       lag(crs_dep_datetime_utc) OVER legs AS previous_flight_crs_dep_datetime_utc,
       lag(dep_datetime_utc) OVER legs AS previous_flight_dep_datetime_utc,
       if(previous_flight_crs_elapsed_time > 120, previous_flight_dep_delay_new, 0) AS previous_flight_dep_delay_new_2
FROM $timed_flights
WINDOW legs AS (PARTITION BY tail_num, fl_date ORDER BY dep_datetime_utc, flight_key)
