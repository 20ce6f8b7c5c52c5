-- The matched airport that each code stands for.
SELECT iata, arg_min(station_id, of_id) AS station_id, arg_min(utc_offset, of_id) AS utc_offset
FROM $airport_station_match
GROUP BY iata
