-- Level codes minus their offsets.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, CAST(user_age_level - 1000 AS INTEGER) AS user_age_level,
       CAST(user_occupation_id - 2000 AS INTEGER) AS user_occupation_id, CAST(user_star_level - 3000 AS INTEGER) AS user_star_level,
       CAST(context_page_id - 4000 AS INTEGER) AS context_page_id, CAST(shop_star_level - 5000 AS INTEGER) AS shop_star_level
FROM targets
