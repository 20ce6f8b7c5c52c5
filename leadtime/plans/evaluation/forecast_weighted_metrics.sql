SELECT model_name,
       (late_precision * (tp + fn) + on_time_precision * (tn + fp)) / row_count AS weighted_precision,
       (tp + tn) / row_count AS weighted_recall,
       (if(tp = 0, 0, 2 * late_precision * late_recall / (late_precision + late_recall)) * (tp + fn)
        + if(tn = 0, 0, 2 * on_time_precision * on_time_recall / (on_time_precision + on_time_recall)) * (tn + fp))
           / row_count AS weighted_f1
FROM $model_confusion_counts
