-- The clean flights between matched airports, with all their columns, stations and times.
SELECT f.*, o.station_id AS origin_station_id, d.station_id AS destination_station_id,
       crs_dep_datetime_local - to_seconds(o.utc_offset * 3600) AS crs_dep_datetime_utc,
       crs_dep_datetime_utc + to_seconds(dep_delay * 60) AS dep_datetime_utc,
       crs_dep_datetime_utc + to_seconds(crs_elapsed_time * 60) AS crs_arr_datetime_utc,
       crs_arr_datetime_utc + to_seconds(arr_delay * 60) AS arr_datetime_utc,
       dep_datetime_utc + to_seconds(o.utc_offset * 3600) AS dep_datetime_local,
       crs_arr_datetime_utc + to_seconds(d.utc_offset * 3600) AS crs_arr_datetime_local,
       arr_datetime_utc + to_seconds(d.utc_offset * 3600) AS arr_datetime_local
FROM $kept_flights f
JOIN $airports_by_code o ON f.origin = o.iata
JOIN $airports_by_code d ON f.dest = d.iata
