SELECT origin, count(*) AS flight_count, count(*) FILTER (dep_del15 = 1) AS late_count,
       late_count / flight_count AS late_share,
       count(temperature_mean) AS flights_with_temperature, avg(temperature_mean) AS mean_temperature
FROM $timed_flights f
LEFT JOIN $station_half_hours w ON w.station_id = f.origin_station_id
    AND w.bucket_start = time_bucket(INTERVAL 30 MINUTE, crs_dep_datetime_utc) - INTERVAL 2 HOUR
GROUP BY origin
