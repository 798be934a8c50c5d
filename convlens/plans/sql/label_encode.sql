-- Each encoded column replaced by its position among the sorted distinct values.
WITH /*CLEAN*/
pm AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT predict_major_cate AS value FROM targets WHERE predict_major_cate IS NOT NULL)),
im AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT item_major_cate AS value FROM targets WHERE item_major_cate IS NOT NULL)),
sc AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT item_second_cate AS value FROM targets)),
ct AS (SELECT value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM (SELECT DISTINCT coalesce(item_city_id, 0) AS value FROM targets))
SELECT t.instance_id, pm.code AS predict_major_cate, im.code AS item_major_cate, sc.code AS item_second_cate, ct.code AS item_city_id
FROM targets t LEFT JOIN pm ON pm.value = t.predict_major_cate LEFT JOIN im ON im.value = t.item_major_cate
LEFT JOIN sc ON sc.value = t.item_second_cate LEFT JOIN ct ON ct.value = coalesce(t.item_city_id, 0)
