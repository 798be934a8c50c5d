WITH latest AS (
  SELECT * FROM prediction_scores
  QUALIFY row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) = 1
),
requests AS (SELECT DISTINCT instance_id FROM ad_requests),
per_group AS (
  SELECT model, fold, count(r.instance_id) FILTER (predicted_score IS NOT NULL) AS delivered,
    avg(predicted_score) FILTER (r.instance_id IS NOT NULL) AS mean_score
  FROM latest LEFT JOIN requests r USING (instance_id) GROUP BY ALL
)
SELECT model, fold, (SELECT count(*) FROM requests) AS requests, delivered, (SELECT count(*) FROM requests) - delivered AS missing, mean_score
FROM per_group
