-- One row per cell of the raw flights, with the value as a number if its column is numeric.
SELECT column_name, cell.text IS NULL OR (cell.is_numeric AND isnan(try_cast(cell.text AS DOUBLE))) AS is_missing,
       if(cell.is_numeric AND NOT is_missing, try_cast(cell.text AS DOUBLE), NULL) AS value
FROM (
    UNPIVOT (SELECT {text: COLUMNS(*)::VARCHAR, is_numeric: typeof(COLUMNS(*)) <> 'VARCHAR'} FROM flights)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
