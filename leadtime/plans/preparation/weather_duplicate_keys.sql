SELECT station AS station_id, date AS read_date, station || '-' || strftime(date, '%Y-%m-%d %H:%M:%S') AS reading_id,
       count(*) AS row_count, count(DISTINCT report) AS versions
FROM weather report
GROUP BY station, date
HAVING count(*) > 1
