WITH due AS MATERIALIZED (
    SELECT flight_key, origin, dep_delay, dep_datetime_utc AS left_at,
           crs_dep_datetime_utc - INTERVAL 2 HOUR AS forecast_at
    FROM $timed_flights
), recent AS (
    SELECT f.flight_key, count(h.flight_key) AS recent_departures,
           count(*) FILTER (h.dep_delay >= 15) AS recent_late,
           coalesce(sum(h.dep_delay) FILTER (h.dep_delay >= 15), 0) AS recent_late_minutes
    FROM due f LEFT JOIN due h
      ON f.origin = h.origin AND f.flight_key != h.flight_key
     AND h.left_at <= f.forecast_at AND h.left_at > f.forecast_at - INTERVAL 24 HOUR
    GROUP BY 1
)
SELECT f.flight_key, f.origin, f.forecast_at, recent_departures, recent_late, recent_late_minutes,
       epoch(f.forecast_at - late.left_at) / 60 AS minutes_since_late
FROM due f
JOIN recent USING (flight_key)
ASOF LEFT JOIN (SELECT DISTINCT origin, left_at FROM due WHERE dep_delay >= 15) late
  ON f.origin = late.origin AND f.forecast_at >= late.left_at
