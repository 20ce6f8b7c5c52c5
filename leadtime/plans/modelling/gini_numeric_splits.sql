SELECT feature, split_no, threshold, left_on_time, left_late, right_on_time, right_late, impurity
FROM $gini_splits
WHERE threshold IS NOT NULL
