-- Latest run per (instance_id, model, fold); a non-null, then the smallest, score wins a tie.
WITH latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1)
SELECT instance_id, model, fold, predicted_score, run_at FROM latest
