SELECT fold_number::INT AS fold_number, count(flight_key) AS row_count, count(*) FILTER (dep_del15 = 1) AS late_count,
       late_count / nullif(row_count, 0) AS late_share,
       min(crs_dep_datetime_utc) AS first_departure, max(crs_dep_datetime_utc) AS last_departure,
       bool_and(row_count > 0) OVER (PARTITION BY fold_number // 2) AS block_usable
FROM range(20) folds (fold_number) LEFT JOIN $folded_flights USING (fold_number)
GROUP BY fold_number
