-- The decoded reports of all stations.
SELECT * REPLACE (
    CASE WHEN wind_direction_quality IN ('1', '5') AND regexp_full_match(wind_direction, '[+-]?[0-9]+')
         THEN nullif(try_cast(wind_direction AS DOUBLE), 999) END AS wind_direction,
    CASE WHEN wind_speed_quality IN ('1', '5') AND regexp_full_match(wind_speed, '[+-]?[0-9]+')
         THEN nullif(try_cast(wind_speed AS DOUBLE), 9999) END AS wind_speed,
    CASE WHEN ceiling_height_quality IN ('1', '5') AND regexp_full_match(ceiling_height, '[+-]?[0-9]+')
         THEN nullif(try_cast(ceiling_height AS DOUBLE), 99999) END AS ceiling_height,
    CASE WHEN visibility_distance_quality IN ('1', '5') AND regexp_full_match(visibility_distance, '[+-]?[0-9]+')
         THEN nullif(try_cast(visibility_distance AS DOUBLE), 999999) END AS visibility_distance,
    CASE WHEN temperature_quality IN ('1', '5') AND regexp_full_match(temperature, '[+-]?[0-9]+')
         THEN nullif(try_cast(temperature AS DOUBLE), 9999) END AS temperature,
    CASE WHEN temperature_dewpoint_quality IN ('1', '5') AND regexp_full_match(temperature_dewpoint, '[+-]?[0-9]+')
         THEN nullif(try_cast(temperature_dewpoint AS DOUBLE), 9999) END AS temperature_dewpoint,
    CASE WHEN air_pressure_quality IN ('1', '5') AND regexp_full_match(air_pressure, '[+-]?[0-9]+')
         THEN nullif(try_cast(air_pressure AS DOUBLE), 99999) END AS air_pressure)
FROM $report_fields
