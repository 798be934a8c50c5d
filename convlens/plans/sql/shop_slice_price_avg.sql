-- Mean price level over all target rows of the same half-day and shop.
WITH /*CLEAN*/
x AS (SELECT instance_id, shop_id,
             avg(item_price_level) OVER (PARTITION BY slot, shop_id) AS m FROM targets)
SELECT instance_id, CASE WHEN shop_id IS NOT NULL THEN m END AS shop_price_level_avg FROM x
