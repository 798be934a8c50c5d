-- Item purchases over the 4 preceding half-days divided by 1 + the purchases of its
-- second-level category and of its brand, each as its own range join.
WITH /*CLEAN*/
it AS (SELECT t.instance_id, sum(h.is_trade) AS s, count(h.instance_id) AS n FROM targets t
       LEFT JOIN hist h ON h.item_id = t.item_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
ct AS (SELECT t.instance_id, sum(h.is_trade) AS s, count(h.instance_id) AS n FROM targets t
       LEFT JOIN hist h ON h.item_second_cate = t.item_second_cate AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
br AS (SELECT t.instance_id, sum(h.is_trade) AS s, count(h.instance_id) AS n FROM targets t
       LEFT JOIN hist h ON h.item_brand_id = t.item_brand_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id)
SELECT it.instance_id,
       CASE WHEN it.n > 0 AND ct.n > 0 THEN it.s / (1 + ct.s) END AS item_pct_in_cate,
       CASE WHEN it.n > 0 AND br.n > 0 THEN it.s / (1 + br.s) END AS item_pct_in_brand
FROM it JOIN ct USING (instance_id) JOIN br USING (instance_id)
