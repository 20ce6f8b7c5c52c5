WITH runtimes AS (
    SELECT experiment_id, model_name, coalesce(sum(runtime_ms), 0)::BIGINT AS runtime_ms
    FROM (SELECT DISTINCT * FROM fold_scores)
    GROUP BY ALL
), judged AS (
    SELECT *, score > lag(score) OVER ladder AND (runtime_ms <= lag(runtime_ms) OVER ladder
              OR (p_value_to_prev < 0.05 AND runtime_ms < 2 * lag(runtime_ms) OVER ladder)) AS qualifies
    FROM $welch_model_ladder JOIN runtimes USING (experiment_id, model_name)
    WINDOW ladder AS (PARTITION BY experiment_id ORDER BY position)
)
SELECT experiment_id, model_name, position, score, runtime_ms
FROM judged
WHERE qualifies OR position = 1
QUALIFY position = max(position) OVER (PARTITION BY experiment_id)
