-- One row per flight and categorical schedule column.
SELECT flight_key, year, unnest([1, 2, 3, 4, 5]) AS feature_no,
       unnest(['origin', 'dest', 'op_unique_carrier', 'month', 'day_of_week']) AS feature,
       unnest([origin, dest, op_unique_carrier, month::VARCHAR, day_of_week::VARCHAR]) AS level,
       unnest([0, 0, 0, month, day_of_week]) AS number
FROM $distinct_flights
