-- Price minus brand, category (history), shop (same half-day) and age-group (history)
-- averages, and those differences over the averages. The age-group value subtracts the
-- average from itself.
WITH /*CLEAN*/
b AS (SELECT t.instance_id, avg(h.item_price_level) AS m FROM targets t LEFT JOIN hist h
      ON h.item_brand_id = t.item_brand_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
c AS (SELECT t.instance_id, avg(h.item_price_level) AS m FROM targets t LEFT JOIN hist h
      ON h.item_second_cate = t.item_second_cate AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
a AS (SELECT t.instance_id, avg(h.item_price_level) AS m FROM targets t LEFT JOIN hist h
      ON h.user_age_level = t.user_age_level AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
s AS (SELECT instance_id, CASE WHEN shop_id IS NOT NULL THEN avg(item_price_level) OVER (PARTITION BY slot, shop_id) END AS m FROM targets),
p AS (SELECT instance_id, CAST(item_price_level AS DOUBLE) AS price FROM targets)
SELECT p.instance_id,
  p.price - b.m AS above_brand_price_level_avg_value, (p.price - b.m) / nullif(b.m, 0) AS above_brand_price_level_avg_rate,
  p.price - c.m AS above_cate_price_level_avg_value, (p.price - c.m) / nullif(c.m, 0) AS above_cate_price_level_avg_rate,
  p.price - s.m AS above_shop_price_level_avg_value, (p.price - s.m) / nullif(s.m, 0) AS above_shop_price_level_avg_rate,
  a.m - a.m AS above_user_view_price_level_avg_value, (a.m - a.m) / nullif(a.m, 0) AS above_user_view_price_level_avg_rate
FROM p JOIN b USING (instance_id) JOIN c USING (instance_id) JOIN a USING (instance_id) JOIN s USING (instance_id)
