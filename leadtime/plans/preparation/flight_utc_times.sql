SELECT flight_key, origin_station_id, destination_station_id,
       crs_dep_datetime_local, dep_datetime_local, crs_arr_datetime_local, arr_datetime_local,
       crs_dep_datetime_utc, dep_datetime_utc, crs_arr_datetime_utc, arr_datetime_utc
FROM $timed_flights
