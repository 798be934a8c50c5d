-- Weighted shop score, null when any part is missing.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, 1.0 * shop_score_service + 0.8 * shop_score_delivery + 1.2 * shop_score_description AS shop_score_total
FROM targets
