SELECT station_id, if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon, count(*) AS row_count
FROM stations
GROUP BY 1, 2, 3
