WITH /*CLEAN*/
latest AS (
  SELECT * FROM prediction_scores
  QUALIFY row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) = 1
),
means AS (
  SELECT instance_id, (a.predicted_score + b.predicted_score) / 2 AS p
  FROM latest a JOIN latest b USING (instance_id)
  WHERE a.model = 'logistic' AND b.model = 'gbt_categorical' AND a.fold IS NULL AND b.fold IS NULL AND p IS NOT NULL
),
validation AS (
  SELECT is_trade AS y, greatest(least(p, 1 - 1e-15), 1e-15) AS p FROM clean_imp JOIN means USING (instance_id)
  WHERE context_timestamp >= 1758672000 AND context_timestamp < 1758715200 AND is_trade IN (0, 1)
)
SELECT instance_id, p AS predicted_score, (SELECT -avg(y * ln(p) + (1 - y) * ln(1 - p)) FROM validation) AS val_loss
FROM means WHERE instance_id IN (SELECT instance_id FROM ad_requests)
