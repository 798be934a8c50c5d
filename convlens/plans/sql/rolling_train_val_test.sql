-- Clean labelled rows by time into train and val, clean requests as test.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, slot,
       CASE WHEN context_timestamp < 1758672000 THEN 'train' ELSE 'val' END AS split, is_trade
FROM clean_imp WHERE is_trade IS NOT NULL AND context_timestamp >= 1758240000 AND context_timestamp < 1758715200
UNION ALL
SELECT instance_id, slot, 'test' AS split, CAST(NULL AS INTEGER) AS is_trade FROM clean_req
