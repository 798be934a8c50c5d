-- Scored ids with a clean impression or request, their label and single-model scores.
WITH /*CLEAN*/
latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1),
known AS (SELECT instance_id, is_trade FROM clean_imp UNION ALL SELECT instance_id, NULL FROM clean_req)
SELECT k.instance_id, k.is_trade,
  (SELECT max(predicted_score) FROM latest l WHERE l.instance_id = k.instance_id AND l.model = 'gbt_categorical' AND l.fold IS NULL) AS gbt_categorical,
  (SELECT max(predicted_score) FROM latest l WHERE l.instance_id = k.instance_id AND l.model = 'gbt_numeric' AND l.fold IS NULL) AS gbt_numeric,
  (SELECT max(predicted_score) FROM latest l WHERE l.instance_id = k.instance_id AND l.model = 'logistic' AND l.fold IS NULL) AS logistic
FROM known k WHERE k.instance_id IN (SELECT instance_id FROM latest)
