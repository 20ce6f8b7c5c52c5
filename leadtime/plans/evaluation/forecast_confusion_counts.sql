SELECT model_name, origin,
       count(*) FILTER (dep_del15 = 1 AND prediction = 1) AS tp,
       count(*) FILTER (dep_del15 = 0 AND prediction = 1) AS fp,
       count(*) FILTER (dep_del15 = 0 AND prediction = 0) AS tn,
       count(*) FILTER (dep_del15 = 1 AND prediction = 0) AS fn,
       count(*) FILTER ((dep_del15 IN (0, 1) AND prediction IN (0, 1)) IS NOT TRUE) AS unscored
FROM (SELECT DISTINCT * FROM forecasts)
GROUP BY model_name, origin
