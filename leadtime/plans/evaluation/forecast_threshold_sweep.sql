WITH counts AS (
    SELECT model_name, probability AS threshold,
           count(*) FILTER (dep_del15 = 1) AS late, count(*) FILTER (dep_del15 = 0) AS on_time
    FROM (SELECT DISTINCT * FROM forecasts)
    WHERE dep_del15 IN (0, 1) AND NOT isnan(probability)
    GROUP BY ALL
), errors AS (
    SELECT model_name, (row_number() OVER rising)::INT AS threshold_no, threshold,
           coalesce(sum(late) OVER above, 0)::BIGINT AS tp, coalesce(sum(on_time) OVER above, 0)::BIGINT AS fp,
           (sum(late) OVER rising)::BIGINT AS fn
    FROM counts
    WINDOW rising AS (PARTITION BY model_name ORDER BY threshold),
           above AS (PARTITION BY model_name ORDER BY threshold ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT *, if(tp = 0, 0, 5 * tp / (5 * tp + fn + 4 * fp)) AS f_beta_score, 47 * fn + 359 * fp AS cost,
       row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold DESC) = 1 AS is_cheapest
FROM errors
