-- Validation rows by absolute miss of the latest gbt_categorical score, largest first.
WITH /*CLEAN*/
latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1),
r AS (SELECT i.instance_id, i.is_trade, l.predicted_score, abs(i.is_trade - l.predicted_score) AS diff
      FROM clean_imp i JOIN latest l USING (instance_id)
      WHERE l.model = 'gbt_categorical' AND l.fold IS NULL AND l.predicted_score IS NOT NULL AND i.is_trade IS NOT NULL
        AND i.context_timestamp >= 1758672000 AND i.context_timestamp < 1758715200)
SELECT CAST(row_number() OVER (ORDER BY diff DESC, instance_id) AS BIGINT) AS ordinal, instance_id, is_trade, predicted_score, diff FROM r
