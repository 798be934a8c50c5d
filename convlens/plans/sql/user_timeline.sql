-- Clean impressions of the user behind the clean impression with the smallest id, in time order.
WITH /*CLEAN*/
anchor AS (SELECT user_id FROM clean_imp WHERE instance_id = (SELECT min(instance_id) FROM clean_imp) AND user_id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY context_timestamp, instance_id) AS BIGINT) AS ordinal, instance_id, context_timestamp,
       item_id, item_brand_id, item_price_level, shop_id, is_trade
FROM clean_imp WHERE user_id IN (SELECT user_id FROM anchor)
