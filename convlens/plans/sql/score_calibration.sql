WITH /*CLEAN*/
latest AS (
  SELECT * FROM prediction_scores
  QUALIFY row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) = 1
),
numbered AS (
  SELECT model, fold, predicted_score, is_trade,
    row_number() OVER (PARTITION BY model, fold ORDER BY predicted_score, instance_id) - 1 AS number,
    count(*) OVER (PARTITION BY model, fold) AS n
  FROM latest JOIN clean_imp USING (instance_id)
  WHERE predicted_score IS NOT NULL AND is_trade IN (0, 1)
)
SELECT model, fold, CAST(1 + 10 * number // n AS INTEGER) AS decile, count(*) AS pairs, min(predicted_score) AS min_score,
  max(predicted_score) AS max_score, avg(predicted_score) AS mean_score, avg(is_trade) AS trade_rate
FROM numbered GROUP BY ALL
