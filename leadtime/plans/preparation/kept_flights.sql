-- The clean flights with all their columns.
SELECT *
FROM $distinct_flights
WHERE cancelled = 0 AND diverted = 0 AND air_time > 30
  AND arr_time IS NOT NULL AND tail_num IS NOT NULL AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
QUALIFY crs_dep_time = max(crs_dep_time) OVER (PARTITION BY tail_num, fl_date, origin_airport_id)
