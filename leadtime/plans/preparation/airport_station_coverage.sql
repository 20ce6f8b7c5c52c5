WITH remote AS (
    SELECT of_id,
           min(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2))))) AS remote_km
    FROM (SELECT * FROM $eligible_airports ANTI JOIN $airport_stations_nearby USING (of_id)) a
    JOIN $station_position_counts s ON s.lat IS NOT NULL AND s.lon IS NOT NULL
    GROUP BY of_id
)
SELECT of_id, iata, count(station_id) AS stations_nearby, coalesce(min(distance_km), min(remote_km)) AS nearest_km,
       coalesce(nearest_km <= 5, false) AS is_matched
FROM $eligible_airports LEFT JOIN $airport_stations_nearby USING (of_id) LEFT JOIN remote USING (of_id)
GROUP BY of_id, iata
