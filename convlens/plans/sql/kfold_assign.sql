-- Fold = first eight hex digits of md5('<instance_id>:0') as an integer, mod 5.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, CAST(CAST(('0x' || substr(md5(CAST(instance_id AS VARCHAR) || ':0'), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS fold
FROM clean_imp WHERE is_trade IS NOT NULL AND context_timestamp >= 1758240000 AND context_timestamp < 1758672000
