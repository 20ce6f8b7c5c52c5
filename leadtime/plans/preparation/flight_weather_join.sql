WITH joined AS (
    SELECT flight_key, year, origin_station_id, w.* EXCLUDE (bucket_start),
           time_bucket(INTERVAL 30 MINUTE, crs_dep_datetime_utc) - INTERVAL 2 HOUR AS bucket_start
    FROM $timed_flights f
    LEFT JOIN $station_half_hours w ON w.station_id = f.origin_station_id
        AND w.bucket_start = time_bucket(INTERVAL 30 MINUTE, crs_dep_datetime_utc) - INTERVAL 2 HOUR
)
SELECT flight_key, origin_station_id, bucket_start, readings IS NOT NULL AS has_weather,
       coalesce(COLUMNS('.*_(mean|min|max)'), avg(if(year < 2019, COLUMNS('.*_(mean|min|max)'), NULL)) OVER ())
FROM joined
