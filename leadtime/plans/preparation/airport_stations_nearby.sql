-- Positions within 100 km differ by less than one degree of latitude.
SELECT of_id, station_id,
       min(2 * 6371 * asin(sqrt(least(1, pow(sin(radians(s.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lon - a.lon) / 2), 2))))) AS distance_km
FROM $eligible_airports a
JOIN $station_position_counts s ON s.lat BETWEEN a.lat - 1 AND a.lat + 1
WHERE s.lon IS NOT NULL
GROUP BY of_id, station_id
HAVING distance_km <= 100
