SELECT feature, last_left, left_on_time, left_late, right_on_time, right_late, left_gini, right_gini, impurity
FROM $gini_splits
WHERE last_left IS NOT NULL
