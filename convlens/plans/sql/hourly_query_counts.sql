-- Target rows of the same half-day and UTC hour with the same user, item, shop and second
-- category.
WITH /*CLEAN*/
x AS (SELECT instance_id, user_id, item_id, shop_id, item_second_cate,
             count(*) OVER (PARTITION BY slot, hour, user_id) AS u, count(*) OVER (PARTITION BY slot, hour, item_id) AS i,
             count(*) OVER (PARTITION BY slot, hour, shop_id) AS s, count(*) OVER (PARTITION BY slot, hour, item_second_cate) AS c
      FROM targets)
SELECT instance_id,
       CAST(CASE WHEN user_id IS NOT NULL THEN u END AS BIGINT) AS today_user_query_hour,
       CAST(CASE WHEN item_id IS NOT NULL THEN i END AS BIGINT) AS today_item_query_hour,
       CAST(CASE WHEN shop_id IS NOT NULL THEN s END AS BIGINT) AS today_shop_query_hour,
       CAST(CASE WHEN item_second_cate IS NOT NULL THEN c END AS BIGINT) AS today_cate_query_hour
FROM x
