WITH /*CLEAN*/
split_rows AS (
  SELECT *, CASE WHEN is_trade IS NULL THEN 'test' WHEN context_timestamp < 1758672000 THEN 'train' ELSE 'val' END AS split
  FROM targets WHERE is_trade IS NULL OR context_timestamp >= 1758240000 AND context_timestamp < 1758715200
),
long_rows AS (
  SELECT 'item_price_level' AS attribute, true AS ordered, split, CAST(item_price_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'item_sales_level' AS attribute, true AS ordered, split, CAST(item_sales_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'item_collected_level' AS attribute, true AS ordered, split, CAST(item_collected_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'item_pv_level' AS attribute, true AS ordered, split, CAST(item_pv_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'user_age_level' AS attribute, true AS ordered, split, CAST(user_age_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'user_star_level' AS attribute, true AS ordered, split, CAST(user_star_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'context_page_id' AS attribute, true AS ordered, split, CAST(context_page_id AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'shop_review_num_level' AS attribute, true AS ordered, split, CAST(shop_review_num_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'shop_review_positive_rate' AS attribute, true AS ordered, split, CAST(shop_review_positive_rate AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'shop_star_level' AS attribute, true AS ordered, split, CAST(shop_star_level AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'shop_score_service' AS attribute, true AS ordered, split, CAST(shop_score_service AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'shop_score_delivery' AS attribute, true AS ordered, split, CAST(shop_score_delivery AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'shop_score_description' AS attribute, true AS ordered, split, CAST(shop_score_description AS DOUBLE) AS level, CAST(NULL AS BIGINT) AS id FROM split_rows
  UNION ALL SELECT 'item_id', false, split, NULL, CAST(item_id AS BIGINT) FROM split_rows
  UNION ALL SELECT 'item_brand_id', false, split, NULL, CAST(item_brand_id AS BIGINT) FROM split_rows
  UNION ALL SELECT 'item_city_id', false, split, NULL, CAST(item_city_id AS BIGINT) FROM split_rows
  UNION ALL SELECT 'shop_id', false, split, NULL, CAST(shop_id AS BIGINT) FROM split_rows
  UNION ALL SELECT 'user_gender_id', false, split, NULL, CAST(user_gender_id AS BIGINT) FROM split_rows
  UNION ALL SELECT 'user_occupation_id', false, split, NULL, CAST(user_occupation_id AS BIGINT) FROM split_rows
),
sizes AS (
  SELECT attribute, split, count(coalesce(level, id)) AS n, 1.0 - count(coalesce(level, id)) / count(*) AS null_share
  FROM long_rows GROUP BY ALL
),
points AS (SELECT DISTINCT attribute, ordered, level, id FROM long_rows WHERE coalesce(level, id) IS NOT NULL),
value_counts AS (SELECT attribute, split, level, id, count(*) AS n FROM long_rows GROUP BY ALL),
shares AS (
  SELECT p.attribute, p.ordered, p.level, p.id, s.split, coalesce(sum(c.n), 0) / nullif(any_value(s.n), 0) AS share
  FROM points p JOIN sizes s USING (attribute)
  LEFT JOIN value_counts c ON c.attribute = p.attribute AND c.split = s.split AND (c.id = p.id OR c.level <= p.level)
  GROUP BY ALL
)
SELECT a.attribute, o.split, any_value(t.null_share) AS train_null_share, any_value(o.null_share) AS null_share,
  CASE WHEN bool_and(a.ordered) THEN max(abs(a.share - b.share)) ELSE sum(abs(a.share - b.share)) / 2 END AS distance
FROM shares a
JOIN shares b ON b.attribute = a.attribute AND b.level IS NOT DISTINCT FROM a.level AND b.id IS NOT DISTINCT FROM a.id
JOIN sizes t ON t.attribute = a.attribute AND t.split = 'train'
JOIN sizes o ON o.attribute = a.attribute AND o.split = b.split
WHERE a.split = 'train' AND b.split <> 'train'
GROUP BY a.attribute, o.split
