WITH cells AS $schedule_levels, kept AS (
    SELECT *
    FROM (SELECT DISTINCT feature_no, feature, level, number FROM cells WHERE year < 2019)
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY number, level) > 1
), positions AS (
    SELECT feature, level, (row_number() OVER (ORDER BY feature_no, number, level) - 1)::INT AS position FROM kept
)
SELECT flight_key, feature, level, position FROM cells JOIN positions USING (feature, level)
