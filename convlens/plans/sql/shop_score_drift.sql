-- Percent change of each shop score against its mean over the shop's labelled rows of
-- the 4 preceding half-days; 0 when anything is missing or the mean is 0.
WITH /*CLEAN*/
past AS (SELECT t.instance_id, avg(h.shop_score_service) AS sv, avg(h.shop_score_delivery) AS dl,
                avg(h.shop_score_description) AS ds
         FROM targets t LEFT JOIN hist h ON h.shop_id = t.shop_id AND h.slot BETWEEN t.slot - 4 AND t.slot - 1
         GROUP BY t.instance_id)
SELECT t.instance_id,
  coalesce(100.0 * (t.shop_score_service - past.sv) / nullif(past.sv, 0), 0.0) AS shop_score_service_inc,
  coalesce(100.0 * (t.shop_score_delivery - past.dl) / nullif(past.dl, 0), 0.0) AS shop_score_delivery_inc,
  coalesce(100.0 * (t.shop_score_description - past.ds) / nullif(past.ds, 0), 0.0) AS shop_score_description_inc
FROM targets t JOIN past USING (instance_id)
