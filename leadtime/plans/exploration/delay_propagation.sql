SELECT op_unique_carrier, least(floor(previous_flight_dep_delay_new / 15), 12)::INT AS previous_delay_group,
       coalesce(previous_flight_crs_elapsed_time > 120, false) AS known_ahead,
       count(*) AS flight_count, count(*) FILTER (dep_del15 = 1) AS late_count,
       late_count / flight_count AS late_share, avg(dep_delay) AS mean_dep_delay
FROM $linked_flights
WHERE previous_flight_dep_delay_new IS NOT NULL
GROUP BY 1, 2, 3
