-- Mean of the five fold models' latest scores for ids that all five scored.
WITH latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1)
SELECT instance_id, avg(predicted_score) AS predicted_score FROM latest
WHERE model = 'gbt_kfold' AND fold BETWEEN 0 AND 4 AND predicted_score IS NOT NULL
GROUP BY instance_id HAVING count(*) = 5
