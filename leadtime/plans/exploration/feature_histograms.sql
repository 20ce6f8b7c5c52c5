WITH cells AS (
    SELECT column_name, value, min(value) OVER whole AS min_value, max(value) OVER whole AS max_value
    FROM $feature_cells
    WHERE column_name <> 'dep_del15' AND value IS NOT NULL
    WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, bin::INT AS bin, min_value, max_value,
       count(*) FILTER (bin = if(min_value = max_value, 7,
                                 least(14, floor(15 * (value - min_value) / (max_value - min_value))))) AS row_count
FROM (SELECT *, unnest(range(15)) AS bin FROM cells)
GROUP BY ALL
