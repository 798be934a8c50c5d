-- User age level purchases, non-purchases, views and smoothed rate over the 4 preceding
-- half-days, as a range join of each target row to the labelled rows with the same key.
WITH /*CLEAN*/
agg AS (
  SELECT t.instance_id,
         count(h.instance_id) AS n,
         sum(h.is_trade) AS t,
         count(CASE WHEN h.is_trade = 0 THEN 1 END) AS nt
  FROM targets t
  LEFT JOIN hist h ON h.user_age_level = t.user_age_level AND h.slot BETWEEN t.slot - 4 AND t.slot - 1
  GROUP BY t.instance_id
)
SELECT instance_id,
       CAST(CASE WHEN n > 0 THEN t END AS BIGINT) AS user_age_trade_num,
       CAST(CASE WHEN n > 0 THEN nt END AS BIGINT) AS user_age_not_trade_num,
       CAST(CASE WHEN n > 0 THEN t + nt END AS BIGINT) AS user_age_view_num,
       CASE WHEN n > 0 THEN t / (1 + t + nt) ELSE 0.0 END AS user_age_trade_rate
FROM agg
