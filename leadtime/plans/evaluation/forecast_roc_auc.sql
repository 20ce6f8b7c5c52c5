-- The Mann-Whitney statistic, from the mean rank of tied rows.
WITH ranked AS (
    SELECT model_name, dep_del15,
           rank() OVER (PARTITION BY model_name ORDER BY probability)
               + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mean_rank
    FROM (SELECT DISTINCT * FROM forecasts)
    WHERE dep_del15 IN (0, 1) AND NOT isnan(probability)
)
SELECT model_name, count(*) FILTER (dep_del15 = 1) AS late_rows, count(*) FILTER (dep_del15 = 0) AS on_time_rows,
       (sum(mean_rank) FILTER (dep_del15 = 1) - late_rows * (late_rows + 1) / 2)
           / nullif(late_rows * on_time_rows, 0) AS roc_auc
FROM ranked
GROUP BY model_name
