-- Position of the row among the distinct times of the user's rows with the same item_brand_id
-- in the half-day: ascending and descending dense ranks, their span and relative place.
WITH /*CLEAN*/
x AS (SELECT instance_id, user_id, item_brand_id AS e,
             dense_rank() OVER (PARTITION BY slot, user_id, item_brand_id ORDER BY context_timestamp) AS a,
             dense_rank() OVER (PARTITION BY slot, user_id, item_brand_id ORDER BY context_timestamp DESC) AS d
      FROM targets)
SELECT instance_id,
       CAST(CASE WHEN user_id IS NOT NULL AND e IS NOT NULL THEN d END AS INTEGER) AS today_user_view_brand_rev_time,
       CAST(CASE WHEN user_id IS NOT NULL AND e IS NOT NULL THEN a END AS INTEGER) AS today_user_view_brand_time,
       CAST(CASE WHEN user_id IS NOT NULL AND e IS NOT NULL THEN a + d - 1 END AS INTEGER) AS today_user_view_brand_num,
       CASE WHEN user_id IS NOT NULL AND e IS NOT NULL THEN a / (1.0 + a + d - 1) END AS today_user_view_brand_pct
FROM x
