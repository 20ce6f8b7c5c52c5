SELECT model_name, row_count, late_precision, late_recall,
       if(tp = 0, 0, 1.25 * late_precision * late_recall / (0.25 * late_precision + late_recall)) AS f_beta_score
FROM $model_confusion_counts
