-- The weight with the lowest validation loss, the lowest weight on a tie.
WITH /*CLEAN*/
latest AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, model, fold ORDER BY run_at DESC, predicted_score ASC NULLS LAST) AS _rn FROM prediction_scores) WHERE _rn = 1),
pairs AS (SELECT CASE WHEN i.context_timestamp >= 1758240000 AND i.context_timestamp < 1758672000 THEN 'train'
                  WHEN i.context_timestamp >= 1758672000 AND i.context_timestamp < 1758715200 THEN 'val' END AS split,
                  i.is_trade AS y, a.predicted_score AS a, b.predicted_score AS b
           FROM clean_imp i
           JOIN latest a ON a.instance_id = i.instance_id AND a.model = 'gbt_numeric' AND a.fold IS NULL
           JOIN latest b ON b.instance_id = i.instance_id AND b.model = 'gbt_categorical' AND b.fold IS NULL
           WHERE i.is_trade IS NOT NULL AND a.predicted_score IS NOT NULL AND b.predicted_score IS NOT NULL),
grid AS (SELECT range / 20.0 AS w FROM range(21)),
losses AS (SELECT g.w, p.split, -(p.y * ln(greatest(least(g.w * p.a + (1 - g.w) * p.b, 1 - 1e-15), 1e-15))
                  + (1 - p.y) * ln(1 - greatest(least(g.w * p.a + (1 - g.w) * p.b, 1 - 1e-15), 1e-15))) AS ll
           FROM grid g JOIN pairs p ON true),
table_grid AS (SELECT g.w, avg(CASE WHEN l.split = 'train' THEN l.ll END) AS train_loss,
                      avg(CASE WHEN l.split = 'val' THEN l.ll END) AS val_loss
               FROM grid g LEFT JOIN losses l ON l.w = g.w GROUP BY g.w)
SELECT w, val_loss FROM table_grid WHERE val_loss IS NOT NULL ORDER BY val_loss, w LIMIT 1
