SELECT concat_ws('-', fl_date, op_unique_carrier, op_carrier_fl_num, origin, crs_dep_time) AS flight_key,
       log10(if(isnan(actual_elapsed_time) OR actual_elapsed_time <= 0, NULL, actual_elapsed_time))
           AS actual_elapsed_time_log,
       log10(if(isnan(air_time) OR air_time <= 0, NULL, air_time)) AS air_time_log,
       log10(if(isnan(arr_delay) OR arr_delay <= 0, NULL, arr_delay)) AS arr_delay_log,
       log10(if(isnan(arr_delay_new) OR arr_delay_new <= 0, NULL, arr_delay_new)) AS arr_delay_new_log,
       log10(if(isnan(carrier_delay) OR carrier_delay <= 0, NULL, carrier_delay)) AS carrier_delay_log,
       log10(if(isnan(crs_elapsed_time) OR crs_elapsed_time <= 0, NULL, crs_elapsed_time)) AS crs_elapsed_time_log,
       log10(if(isnan(dep_delay) OR dep_delay <= 0, NULL, dep_delay)) AS dep_delay_log,
       log10(if(isnan(dep_delay_new) OR dep_delay_new <= 0, NULL, dep_delay_new)) AS dep_delay_new_log,
       log10(if(isnan(distance) OR distance <= 0, NULL, distance)) AS distance_log,
       log10(if(isnan(late_aircraft_delay) OR late_aircraft_delay <= 0, NULL, late_aircraft_delay))
           AS late_aircraft_delay_log,
       log10(if(isnan(nas_delay) OR nas_delay <= 0, NULL, nas_delay)) AS nas_delay_log,
       log10(if(isnan(security_delay) OR security_delay <= 0, NULL, security_delay)) AS security_delay_log,
       log10(if(isnan(taxi_in) OR taxi_in <= 0, NULL, taxi_in)) AS taxi_in_log,
       log10(if(isnan(taxi_out) OR taxi_out <= 0, NULL, taxi_out)) AS taxi_out_log,
       log10(if(isnan(weather_delay) OR weather_delay <= 0, NULL, weather_delay)) AS weather_delay_log
FROM flights
