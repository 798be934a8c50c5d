-- Slot, UTC date and half of day of clean rows timed from 2025-09-19 00:00 UTC on.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, slot, CAST(make_timestamp(CAST(context_timestamp AS BIGINT) * 1000000) AS DATE) AS day,
       CASE WHEN hour < 12 THEN 'am' ELSE 'pm' END AS half
FROM targets WHERE context_timestamp >= 1758240000
