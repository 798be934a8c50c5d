-- 0.6 * gbt_numeric + 0.4 * gbt_categorical for every request scored by both.
WITH latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1)
SELECT r.instance_id, 0.6 * a.predicted_score + (1 - 0.6) * b.predicted_score AS predicted_score
FROM (SELECT DISTINCT instance_id FROM ad_requests) r
JOIN latest a ON a.instance_id = r.instance_id AND a.model = 'gbt_numeric' AND a.fold IS NULL AND a.predicted_score IS NOT NULL
JOIN latest b ON b.instance_id = r.instance_id AND b.model = 'gbt_categorical' AND b.fold IS NULL AND b.predicted_score IS NOT NULL
