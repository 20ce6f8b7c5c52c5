SELECT flight_key, previous_flight_origin_airport_id, previous_flight_dep_delay_new, previous_flight_dep_del15,
       previous_flight_crs_elapsed_time, previous_flight_crs_dep_datetime_utc, previous_flight_dep_datetime_utc,
       previous_flight_dep_delay_new_2
FROM $linked_flights
