WITH cells AS (
    SELECT flight_key, year, name, value
    FROM $distinct_flights
    UNPIVOT INCLUDE NULLS (value FOR name IN (crs_elapsed_time, air_time, taxi_out, taxi_in, distance))
), filled AS (
    SELECT * REPLACE (coalesce(value, avg(value) FILTER (year < 2019) OVER (PARTITION BY name)) AS value) FROM cells
), scaled AS (
    SELECT flight_key, name,
           coalesce(value / nullif(stddev_samp(value) FILTER (year < 2019) OVER (PARTITION BY name), 0), 0) AS value
    FROM filled
)
SELECT flight_key,
       any_value(value) FILTER (name = 'crs_elapsed_time') AS crs_elapsed_time_scaled,
       any_value(value) FILTER (name = 'air_time') AS air_time_scaled,
       any_value(value) FILTER (name = 'taxi_out') AS taxi_out_scaled,
       any_value(value) FILTER (name = 'taxi_in') AS taxi_in_scaled,
       any_value(value) FILTER (name = 'distance') AS distance_scaled
FROM scaled
GROUP BY flight_key
