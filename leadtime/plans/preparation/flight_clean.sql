SELECT flight_key, fl_date, tail_num, op_unique_carrier, origin, origin_airport_id, dest, crs_dep_time,
       dep_delay, arr_delay, air_time, dep_del15
FROM $kept_flights
