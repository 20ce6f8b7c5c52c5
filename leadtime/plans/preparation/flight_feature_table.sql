WITH filled AS (
    SELECT f.*, dayofyear(crs_dep_datetime_local) AS dep_day_of_year,
           coalesce(COLUMNS('.*_(mean|max)'), avg(if(year < 2019, COLUMNS('.*_(mean|max)'), NULL)) OVER ())
    FROM $linked_flights f
    LEFT JOIN $station_half_hours w ON w.station_id = f.origin_station_id
        AND w.bucket_start = time_bucket(INTERVAL 30 MINUTE, crs_dep_datetime_utc) - INTERVAL 150 MINUTE
)
SELECT flight_key, dep_del15, year, crs_dep_datetime_utc, origin, dest, op_unique_carrier, month, day_of_week,
       previous_flight_origin_airport_id, day_of_month::DOUBLE AS day_of_month,
       (hour(crs_dep_datetime_local) * 60 + minute(crs_dep_datetime_local))::DOUBLE AS dep_minute_of_day,
       log10(nullif(greatest(dep_day_of_year, 0), 0)) AS dep_day_of_year_log,
       log10(nullif(greatest(crs_elapsed_time, 0), 0)) AS crs_elapsed_time_log,
       log10(nullif(greatest(distance, 0), 0)) AS distance_log,
       log10(nullif(greatest(previous_flight_crs_elapsed_time, 0), 0)) AS previous_flight_crs_elapsed_time_log,
       log10(nullif(greatest(wind_speed_mean, 0), 0)) AS wind_speed_mean_log,
       log10(nullif(greatest(wind_speed_max, 0), 0)) AS wind_speed_max_log,
       log10(nullif(greatest(ceiling_height_mean, 0), 0)) AS ceiling_height_mean_log,
       log10(nullif(greatest(visibility_distance_mean, 0), 0)) AS visibility_distance_mean_log,
       log10(nullif(greatest(visibility_distance_max, 0), 0)) AS visibility_distance_max_log,
       log10(nullif(greatest(temperature_mean, 0), 0)) AS temperature_mean_log,
       log10(nullif(greatest(temperature_dewpoint_mean, 0), 0)) AS temperature_dewpoint_mean_log,
       log10(nullif(greatest(air_pressure_mean, 0), 0)) AS air_pressure_mean_log,
       log10(nullif(greatest(previous_flight_dep_delay_new_2, 0), 0)) AS previous_flight_dep_delay_new_2_log
FROM filled
