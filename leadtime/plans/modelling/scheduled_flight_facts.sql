-- What is known about each scheduled flight of 2019 two hours ahead: a forecast without the model's verdict.
WITH legs AS (
    SELECT f.*, o.station_id, crs_dep_datetime_local - to_seconds(o.utc_offset * 3600) AS scheduled_at,
           scheduled_at + to_seconds(dep_delay * 60) AS left_at, scheduled_at - INTERVAL 2 HOUR AS forecast_at
    FROM $distinct_flights f
    JOIN $airports_by_code o ON f.origin = o.iata
    JOIN $airports_by_code d ON f.dest = d.iata
    WHERE year = 2019
), half_hours AS MATERIALIZED $station_half_hours, weather_fills AS (
    SELECT avg(wind_speed_mean) AS wind, avg(temperature_mean) AS temperature
    FROM $timed_flights f
    JOIN half_hours w ON w.station_id = f.origin_station_id
        AND w.bucket_start = time_bucket(INTERVAL 30 MINUTE, crs_dep_datetime_utc) - INTERVAL 150 MINUTE
    WHERE year < 2019
), feature_fills AS (
    SELECT avg(wind_speed_mean_log) AS wind, avg(temperature_mean_log) AS temperature
    FROM $flight_feature_table
    WHERE dep_del15 IN (0, 1) AND year < 2019
)
SELECT f.flight_key, f.forecast_at, p.flight_key AS previous_flight_key,
       log10(if(p.crs_elapsed_time > 120 AND p.dep_delay_new > 0, p.dep_delay_new, 1))
           AS previous_flight_dep_delay_new_2_log,
       coalesce(log10(nullif(greatest(coalesce(wind_speed_mean, (SELECT wind FROM weather_fills)), 0), 0)),
                (SELECT wind FROM feature_fills), 0) AS wind_speed_mean_log,
       coalesce(log10(nullif(greatest(coalesce(temperature_mean, (SELECT temperature FROM weather_fills)), 0), 0)),
                (SELECT temperature FROM feature_fills), 0) AS temperature_mean_log,
       f.dep_del15
FROM legs f
LEFT JOIN legs p ON p.tail_num = f.tail_num AND p.fl_date = f.fl_date
    AND p.flight_key <> f.flight_key AND p.left_at <= f.forecast_at
LEFT JOIN half_hours w ON w.station_id = f.station_id
    AND w.bucket_start = time_bucket(INTERVAL 30 MINUTE, f.scheduled_at) - INTERVAL 150 MINUTE
QUALIFY row_number() OVER (PARTITION BY f.flight_key ORDER BY p.left_at DESC, p.flight_key DESC) = 1
