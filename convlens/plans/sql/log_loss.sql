-- Clipped log loss of each model's latest scores against clean labels.
WITH /*CLEAN*/
latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1),
pairs AS (SELECT l.model, l.fold, i.is_trade AS y, greatest(least(l.predicted_score, 1 - 1e-15), 1e-15) AS p
          FROM latest l JOIN clean_imp i USING (instance_id)
          WHERE i.is_trade IS NOT NULL AND l.predicted_score IS NOT NULL)
SELECT model, fold, CAST(count(*) AS BIGINT) AS n, -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss
FROM pairs GROUP BY model, fold
