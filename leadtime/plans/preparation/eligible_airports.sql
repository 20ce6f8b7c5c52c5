SELECT of_id, name, iata, icao, lat, lon, timezone, utc_offset
FROM $listed_airports
WHERE country = 'United States' AND type = 'airport' AND utc_offset IS NOT NULL
