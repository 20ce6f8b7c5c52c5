SELECT model_name, fp / nullif(fp + tn, 0) AS false_positive_rate, fn / nullif(fn + tp, 0) AS false_negative_rate,
       tp + fn AS baseline_misses, baseline_misses - fn AS misses_avoided,
       47 * misses_avoided AS gross_saving, gross_saving - 359 * fp AS net_saving
FROM $model_confusion_counts
