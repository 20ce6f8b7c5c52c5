-- The fields of every weather report, as text.
SELECT station AS station_id, date AS read_date,
       string_split(wnd, ',')[1] AS wind_direction,
       string_split(wnd, ',')[2] AS wind_direction_quality,
       string_split(wnd, ',')[3] AS wind_code,
       string_split(wnd, ',')[4] AS wind_speed,
       string_split(wnd, ',')[5] AS wind_speed_quality,
       string_split(cig, ',')[1] AS ceiling_height,
       string_split(cig, ',')[2] AS ceiling_height_quality,
       string_split(cig, ',')[3] AS ceiling_height_determination,
       string_split(cig, ',')[4] AS ceiling_height_cavok,
       string_split(vis, ',')[1] AS visibility_distance,
       string_split(vis, ',')[2] AS visibility_distance_quality,
       string_split(vis, ',')[3] AS visibility_code,
       string_split(vis, ',')[4] AS visibility_code_quality,
       string_split(tmp, ',')[1] AS temperature,
       string_split(tmp, ',')[2] AS temperature_quality,
       string_split(dew, ',')[1] AS temperature_dewpoint,
       string_split(dew, ',')[2] AS temperature_dewpoint_quality,
       string_split(slp, ',')[1] AS air_pressure,
       string_split(slp, ',')[2] AS air_pressure_quality
FROM weather
