-- Pearson correlation of each raw attribute with purchase per time split; the label's
-- deviation is taken over all rows of the split.
WITH /*CLEAN*/
l AS (SELECT *, CASE WHEN context_timestamp >= 1758240000 AND context_timestamp < 1758672000 THEN 'train'
                     WHEN context_timestamp >= 1758672000 AND context_timestamp < 1758715200 THEN 'val' END AS split
      FROM clean_imp WHERE is_trade IS NOT NULL AND context_timestamp >= 1758240000 AND context_timestamp < 1758715200),
ys AS (SELECT split, stddev_pop(is_trade) AS sy FROM l GROUP BY split)
SELECT split, 'item_price_level' AS feature,
       covar_pop(item_price_level, is_trade) / nullif(stddev_pop(item_price_level) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'item_sales_level' AS feature,
       covar_pop(item_sales_level, is_trade) / nullif(stddev_pop(item_sales_level) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'item_collected_level' AS feature,
       covar_pop(item_collected_level, is_trade) / nullif(stddev_pop(item_collected_level) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'item_pv_level' AS feature,
       covar_pop(item_pv_level, is_trade) / nullif(stddev_pop(item_pv_level) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'shop_review_num_level' AS feature,
       covar_pop(shop_review_num_level, is_trade) / nullif(stddev_pop(shop_review_num_level) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'shop_review_positive_rate' AS feature,
       covar_pop(shop_review_positive_rate, is_trade) / nullif(stddev_pop(shop_review_positive_rate) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'shop_star_level' AS feature,
       covar_pop(shop_star_level, is_trade) / nullif(stddev_pop(shop_star_level) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'shop_score_service' AS feature,
       covar_pop(shop_score_service, is_trade) / nullif(stddev_pop(shop_score_service) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'shop_score_delivery' AS feature,
       covar_pop(shop_score_delivery, is_trade) / nullif(stddev_pop(shop_score_delivery) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'shop_score_description' AS feature,
       covar_pop(shop_score_description, is_trade) / nullif(stddev_pop(shop_score_description) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
UNION ALL
SELECT split, 'context_page_id' AS feature,
       covar_pop(context_page_id, is_trade) / nullif(stddev_pop(context_page_id) * (SELECT sy FROM ys WHERE ys.split = l.split), 0) AS corr
FROM l GROUP BY split
