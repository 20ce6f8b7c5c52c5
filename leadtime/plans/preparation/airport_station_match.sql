SELECT of_id, iata, icao, timezone, utc_offset, station_id, distance_km
FROM $eligible_airports JOIN $airport_stations_nearby USING (of_id)
WHERE distance_km <= 5
QUALIFY row_number() OVER (PARTITION BY of_id ORDER BY round(distance_km, 9), station_id) = 1
