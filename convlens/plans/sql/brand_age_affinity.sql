-- Purchases of the row's brand by users of the same age level over the 4 preceding
-- half-days, and their share of all the brand's purchases there.
WITH /*CLEAN*/
pair AS (SELECT t.instance_id, sum(h.is_trade) AS s FROM targets t
         LEFT JOIN hist h ON h.item_brand_id = t.item_brand_id AND h.user_age_level = t.user_age_level
                          AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
br AS (SELECT t.instance_id, sum(h.is_trade) AS s, count(h.instance_id) AS n FROM targets t
       LEFT JOIN hist h ON h.item_brand_id = t.item_brand_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id)
SELECT pair.instance_id,
       CAST(coalesce(pair.s, 0) AS BIGINT) AS brand_age_trade_num,
       CASE WHEN br.n > 0 THEN coalesce(pair.s, 0) / (1 + br.s) ELSE 0.0 END AS brand_age_rate
FROM pair JOIN br USING (instance_id)
