-- (x - mean) / population std over the training rows, nulls as 0; constant columns give 0.
WITH /*CLEAN*/
f AS (SELECT * FROM targets WHERE is_trade IS NOT NULL AND context_timestamp >= 1758240000 AND context_timestamp < 1758672000),
s AS (SELECT avg(coalesce(item_price_level, 0)) AS m1, stddev_pop(coalesce(item_price_level, 0)) AS s1,
             avg(coalesce(item_sales_level, 0)) AS m2, stddev_pop(coalesce(item_sales_level, 0)) AS s2,
             avg(coalesce(item_pv_level, 0)) AS m3, stddev_pop(coalesce(item_pv_level, 0)) AS s3,
             avg(coalesce(shop_review_positive_rate, 0)) AS m4, stddev_pop(coalesce(shop_review_positive_rate, 0)) AS s4,
             avg(coalesce(shop_score_service, 0)) AS m5, stddev_pop(coalesce(shop_score_service, 0)) AS s5,
             avg(coalesce(context_page_id, 0)) AS m6, stddev_pop(coalesce(context_page_id, 0)) AS s6 FROM f)
SELECT instance_id,
  coalesce((coalesce(item_price_level, 0) - m1) / nullif(s1, 0), 0.0) AS item_price_level,
  coalesce((coalesce(item_sales_level, 0) - m2) / nullif(s2, 0), 0.0) AS item_sales_level,
  coalesce((coalesce(item_pv_level, 0) - m3) / nullif(s3, 0), 0.0) AS item_pv_level,
  coalesce((coalesce(shop_review_positive_rate, 0) - m4) / nullif(s4, 0), 0.0) AS shop_review_positive_rate,
  coalesce((coalesce(shop_score_service, 0) - m5) / nullif(s5, 0), 0.0) AS shop_score_service,
  coalesce((coalesce(context_page_id, 0) - m6) / nullif(s6, 0), 0.0) AS context_page_id
FROM targets, s
