-- Count and mean of the non-null latest scores per model and fold.
WITH latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1)
SELECT model, fold, CAST(count(predicted_score) AS BIGINT) AS n, avg(predicted_score) AS mean_score
FROM latest GROUP BY model, fold
