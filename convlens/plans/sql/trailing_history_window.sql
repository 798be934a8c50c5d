-- Each slot with a clean row, paired with the clean labelled rows of its 4 preceding slots.
WITH /*CLEAN*/
s AS (SELECT DISTINCT slot FROM targets)
SELECT s.slot AS target_slot, h.instance_id, h.slot, h.is_trade
FROM s JOIN hist h ON h.slot BETWEEN s.slot - 4 AND s.slot - 1
