-- Leading predicted category, category path head and second category.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, predict_major_cate, item_major_cate, item_second_cate FROM targets
