-- Target rows of the same half-day and shop, and of the same half-day and item.
WITH /*CLEAN*/
x AS (SELECT instance_id, shop_id, item_id,
             count(*) OVER (PARTITION BY slot, shop_id) AS s, count(*) OVER (PARTITION BY slot, item_id) AS i FROM targets)
SELECT instance_id, CAST(CASE WHEN shop_id IS NOT NULL THEN s END AS BIGINT) AS today_shop_view_num,
       CAST(CASE WHEN item_id IS NOT NULL THEN i END AS BIGINT) AS today_item_view_num FROM x
