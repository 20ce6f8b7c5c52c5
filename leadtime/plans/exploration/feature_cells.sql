-- One row per flight and continuous column of the feature table, the label included.
SELECT flight_key, column_name, value
FROM $flight_feature_table
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('dep_del15|day_of_month|dep_minute_of_day|.*_log')))
