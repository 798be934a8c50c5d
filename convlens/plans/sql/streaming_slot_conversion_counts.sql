-- Per (shop, slot of the row's own time): rows, purchases and unlabelled rows of the clean
-- log, each impression counted once by its first delivery.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT shop_id, slot, CAST(count(*) AS BIGINT) AS views, CAST(count(CASE WHEN is_trade = 1 THEN 1 END) AS BIGINT) AS trades,
       CAST(count(CASE WHEN is_trade IS NULL THEN 1 END) AS BIGINT) AS unlabelled
FROM clean_imp WHERE shop_id IS NOT NULL GROUP BY shop_id, slot
