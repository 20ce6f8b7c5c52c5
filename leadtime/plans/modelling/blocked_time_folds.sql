SELECT flight_key, crs_dep_datetime_utc, fold_number, fold_number // 2 AS block_no, fold_number % 2 = 1 AS is_validation
FROM $folded_flights
