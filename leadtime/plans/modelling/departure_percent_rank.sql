SELECT flight_key, dep_datetime_utc, rank() OVER departures AS time_rank, percent_rank() OVER departures AS time_share
FROM $timed_flights
WINDOW departures AS (ORDER BY dep_datetime_utc)
