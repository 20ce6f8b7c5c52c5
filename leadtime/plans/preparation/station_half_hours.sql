-- The half-hour summary of all stations.
SELECT station_id, time_bucket(INTERVAL 30 MINUTE, read_date) AS bucket_start, count(*) AS readings,
       avg(wind_direction) AS wind_direction_mean,
       min(wind_direction) AS wind_direction_min,
       max(wind_direction) AS wind_direction_max,
       avg(wind_speed) AS wind_speed_mean,
       min(wind_speed) AS wind_speed_min,
       max(wind_speed) AS wind_speed_max,
       avg(ceiling_height) AS ceiling_height_mean,
       min(ceiling_height) AS ceiling_height_min,
       max(ceiling_height) AS ceiling_height_max,
       avg(visibility_distance) AS visibility_distance_mean,
       min(visibility_distance) AS visibility_distance_min,
       max(visibility_distance) AS visibility_distance_max,
       avg(temperature) AS temperature_mean,
       min(temperature) AS temperature_min,
       max(temperature) AS temperature_max,
       avg(temperature_dewpoint) AS temperature_dewpoint_mean,
       min(temperature_dewpoint) AS temperature_dewpoint_min,
       max(temperature_dewpoint) AS temperature_dewpoint_max,
       avg(air_pressure) AS air_pressure_mean,
       min(air_pressure) AS air_pressure_min,
       max(air_pressure) AS air_pressure_max
FROM $station_readings
GROUP BY 1, 2
