-- Sorted distinct values per encoded column, coded by position.
WITH /*CLEAN*/
v AS (
  SELECT 'predict_major_cate' AS column_name, predict_major_cate AS value, NULL::BIGINT AS num FROM targets WHERE predict_major_cate IS NOT NULL
  UNION SELECT 'item_major_cate', item_major_cate, NULL FROM targets WHERE item_major_cate IS NOT NULL
  UNION SELECT 'item_second_cate', item_second_cate, NULL FROM targets
  UNION SELECT 'item_city_id', CAST(coalesce(item_city_id, 0) AS VARCHAR), coalesce(item_city_id, 0) FROM targets)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY num, value) - 1 AS INTEGER) AS code
FROM v
