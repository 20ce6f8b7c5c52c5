WITH counts AS (
    SELECT feature, level, count(*) FILTER (year < 2019) AS train_rows, count(*) FILTER (year >= 2019) AS later_rows
    FROM $schedule_levels
    GROUP BY feature, level
)
SELECT feature, level,
       least(row_number() OVER (PARTITION BY feature ORDER BY train_rows DESC, level) - 1,
             count(*) FILTER (train_rows > 0) OVER (PARTITION BY feature))::INT AS level_index,
       train_rows, later_rows
FROM counts
