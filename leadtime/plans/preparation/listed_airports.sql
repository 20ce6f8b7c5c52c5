-- Every airport, with missing values as null and the offset as a number.
SELECT of_id, country, type, lat, lon,
       nullif(nullif(name, ''), '\N') AS name,
       nullif(nullif(iata, ''), '\N') AS iata,
       nullif(nullif(icao, ''), '\N') AS icao,
       nullif(nullif(timezone, ''), '\N') AS timezone,
       CASE WHEN regexp_full_match(trim(utc_offset), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
            THEN try_cast(utc_offset AS DOUBLE) END AS utc_offset
FROM airports
