-- Labelled rows of the 4 preceding half-days with the same user and item, second
-- category or brand; a count of 0 is null.
WITH /*CLEAN*/
i AS (SELECT t.instance_id, count(h.instance_id) AS n FROM targets t LEFT JOIN hist h
      ON h.user_id = t.user_id AND h.item_id = t.item_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
c AS (SELECT t.instance_id, count(h.instance_id) AS n FROM targets t LEFT JOIN hist h
      ON h.user_id = t.user_id AND h.item_second_cate = t.item_second_cate AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id),
b AS (SELECT t.instance_id, count(h.instance_id) AS n FROM targets t LEFT JOIN hist h
      ON h.user_id = t.user_id AND h.item_brand_id = t.item_brand_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1 GROUP BY t.instance_id)
SELECT i.instance_id, CAST(nullif(i.n, 0) AS BIGINT) AS user_view_item_num,
       CAST(nullif(c.n, 0) AS BIGINT) AS user_view_cate_num, CAST(nullif(b.n, 0) AS BIGINT) AS user_view_brand_num
FROM i JOIN c USING (instance_id) JOIN b USING (instance_id)
