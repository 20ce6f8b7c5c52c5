SELECT * FROM $station_readings WHERE station_id IN (SELECT station_id FROM $airport_station_match)
