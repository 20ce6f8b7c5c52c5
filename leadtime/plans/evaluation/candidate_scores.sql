-- The statistics of each candidate that has a score.
SELECT experiment_id, model_name, candidate_no, count(*) AS blocks,
       round(avg(f_beta_score), 9) AS mean_score, round(stddev_pop(f_beta_score), 9) AS std_score,
       row_number() OVER (PARTITION BY experiment_id, model_name ORDER BY mean_score DESC, candidate_no) = 1 AS is_best,
       var_samp(f_beta_score) * (count(DISTINCT f_beta_score) > 1)::INT / count(*) AS squared_error
FROM (SELECT DISTINCT * FROM fold_scores)
WHERE NOT isnan(f_beta_score)
GROUP BY experiment_id, model_name, candidate_no
