SELECT * FROM $station_half_hours WHERE station_id IN (SELECT station_id FROM $airport_station_match)
