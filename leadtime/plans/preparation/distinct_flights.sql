-- One row per leg, with NaN as null.
SELECT * REPLACE (if(isnan(dep_delay), NULL, dep_delay) AS dep_delay,
                  if(isnan(dep_delay_new), NULL, dep_delay_new) AS dep_delay_new,
                  if(isnan(dep_del15), NULL, dep_del15) AS dep_del15,
                  if(isnan(arr_delay), NULL, arr_delay) AS arr_delay,
                  if(isnan(air_time), NULL, air_time) AS air_time,
                  if(isnan(crs_elapsed_time), NULL, crs_elapsed_time) AS crs_elapsed_time,
                  if(isnan(taxi_in), NULL, taxi_in) AS taxi_in,
                  if(isnan(taxi_out), NULL, taxi_out) AS taxi_out,
                  if(isnan(distance), NULL, distance) AS distance),
       concat_ws('-', fl_date, op_unique_carrier, op_carrier_fl_num, origin, crs_dep_time) AS flight_key,
       fl_date::TIMESTAMP + to_minutes(crs_dep_time // 100 * 60 + crs_dep_time % 100) AS crs_dep_datetime_local
FROM (SELECT DISTINCT * FROM flights)
