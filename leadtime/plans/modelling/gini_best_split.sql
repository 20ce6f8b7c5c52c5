WITH best AS (
    SELECT * FROM $gini_splits ORDER BY round(impurity, 12), feature, left_size LIMIT 1
), leaves AS (
    SELECT unnest(['left', 'right']) AS side, feature, last_left, threshold, impurity,
           unnest([left_on_time, right_on_time]) AS on_time, unnest([left_late, right_late]) AS late
    FROM best
)
SELECT *, (late > on_time)::DOUBLE AS prediction, greatest(on_time, late) / (on_time + late) AS probability FROM leaves
