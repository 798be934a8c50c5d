-- Requests with -1 read as null and the first delivery of each request.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, log_file, line_no, item_id, user_id, shop_id, context_timestamp, item_price_level,
       predict_category_property, slot FROM clean_req
