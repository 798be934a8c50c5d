-- Numeric attributes with nulls (and -1) as 0.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, coalesce(item_id, 0) AS item_id, coalesce(item_brand_id, 0) AS item_brand_id,
  coalesce(item_city_id, 0) AS item_city_id, coalesce(item_price_level, 0) AS item_price_level,
  coalesce(item_sales_level, 0) AS item_sales_level, coalesce(item_collected_level, 0) AS item_collected_level,
  coalesce(item_pv_level, 0) AS item_pv_level, coalesce(user_id, 0) AS user_id, coalesce(user_gender_id, 0) AS user_gender_id,
  coalesce(user_age_level, 0) AS user_age_level, coalesce(user_occupation_id, 0) AS user_occupation_id,
  coalesce(user_star_level, 0) AS user_star_level, coalesce(context_id, 0) AS context_id,
  coalesce(context_timestamp, 0) AS context_timestamp, coalesce(context_page_id, 0) AS context_page_id,
  coalesce(shop_id, 0) AS shop_id, coalesce(shop_review_num_level, 0) AS shop_review_num_level,
  coalesce(shop_review_positive_rate, 0) AS shop_review_positive_rate, coalesce(shop_star_level, 0) AS shop_star_level,
  coalesce(shop_score_service, 0) AS shop_score_service, coalesce(shop_score_delivery, 0) AS shop_score_delivery,
  coalesce(shop_score_description, 0) AS shop_score_description
FROM targets
