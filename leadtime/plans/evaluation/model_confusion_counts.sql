-- The confusion counts of each model that has a scored forecast, with precision and recall of both classes.
WITH counts AS (
    SELECT model_name, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(tn)::BIGINT AS tn, sum(fn)::BIGINT AS fn
    FROM $forecast_confusion_counts
    GROUP BY model_name
)
SELECT *, tp + fp + tn + fn AS row_count,
       if(tp = 0, 0, tp / (tp + fp)) AS late_precision, if(tp = 0, 0, tp / (tp + fn)) AS late_recall,
       if(tn = 0, 0, tn / (tn + fn)) AS on_time_precision, if(tn = 0, 0, tn / (tn + fp)) AS on_time_recall
FROM counts
WHERE tp + fp + tn + fn > 0
