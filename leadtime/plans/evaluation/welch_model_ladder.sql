WITH tested AS (
    SELECT experiment_id, model_name, (row_number() OVER ladder)::INT AS position, mean_score AS score,
           nullif(squared_error + lag(squared_error) OVER ladder, 0) AS joint_error,
           (mean_score - lag(mean_score) OVER ladder) / sqrt(joint_error) AS t_value,
           pow(joint_error, 2) / (pow(squared_error, 2) / (blocks - 1)
               + pow(lag(squared_error) OVER ladder, 2) / (lag(blocks) OVER ladder - 1)) AS degrees_of_freedom
    FROM $candidate_scores
    WHERE is_best
    WINDOW ladder AS (PARTITION BY experiment_id ORDER BY mean_score, model_name)
), angles AS (
    SELECT *, degrees_of_freedom AS nu, atan2(sqrt(nu), abs(t_value)) AS angle FROM tested
), tails AS (
    -- The tail is the integral of sin(x)^(nu - 1) from 0 to the angle, by Simpson's rule over x = angle * u^4.
    SELECT *, list_sum([if(step = 4000, 1, 2 + 2 * (step % 2)) * 4 * pow(step / 4000, 3)
                        * pow(sin(angle * pow(step / 4000, 4)), nu - 1) FOR step IN range(1, 4001)])
              * angle / 12000 * exp(lgamma((nu + 1) / 2) - lgamma(nu / 2)) / sqrt(pi()) AS tail
    FROM angles
)
SELECT experiment_id, model_name, position, score, t_value, degrees_of_freedom,
       if(t_value >= 0, tail, 1 - tail) AS p_value_to_prev
FROM tails
