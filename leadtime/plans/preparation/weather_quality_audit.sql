WITH fields AS $report_fields, readings (station_id, measure, value, quality, sentinel) AS (
    SELECT station_id, 'wind_direction', wind_direction, wind_direction_quality, 999 FROM fields
    UNION ALL
    SELECT station_id, 'wind_speed', wind_speed, wind_speed_quality, 9999 FROM fields
    UNION ALL
    SELECT station_id, 'ceiling_height', ceiling_height, ceiling_height_quality, 99999 FROM fields
    UNION ALL
    SELECT station_id, 'visibility_distance', visibility_distance, visibility_distance_quality, 999999 FROM fields
    UNION ALL
    SELECT station_id, 'temperature', temperature, temperature_quality, 9999 FROM fields
    UNION ALL
    SELECT station_id, 'temperature_dewpoint', temperature_dewpoint, temperature_dewpoint_quality, 9999 FROM fields
    UNION ALL
    SELECT station_id, 'air_pressure', air_pressure, air_pressure_quality, 99999 FROM fields
), classed AS (
    SELECT station_id, measure,
           CASE WHEN value IS NULL OR quality IS NULL OR NOT regexp_full_match(value, '[+-]?[0-9]+') THEN 'malformed'
                WHEN try_cast(value AS DOUBLE) = sentinel THEN 'sentinel'
                WHEN quality NOT IN ('1', '5') THEN 'rejected'
                ELSE 'usable' END AS class
    FROM readings
)
SELECT station_id, measure,
       count(*) FILTER (class = 'malformed') AS malformed,
       count(*) FILTER (class = 'sentinel') AS sentinel,
       count(*) FILTER (class = 'rejected') AS rejected,
       count(*) FILTER (class = 'usable') AS usable,
       usable / count(*) AS usable_share
FROM classed
GROUP BY station_id, measure
