-- Ten equal-width bins of shop_score_service over each split's own range, empty bins
-- included; a value belongs to the bin of the highest lower edge it reaches.
WITH /*CLEAN*/
v AS (SELECT CASE WHEN context_timestamp < 1758672000 THEN 'train' ELSE 'val' END AS split, shop_score_service AS x
      FROM clean_imp WHERE is_trade IS NOT NULL AND context_timestamp >= 1758240000 AND context_timestamp < 1758715200
      UNION ALL SELECT 'test', shop_score_service FROM clean_req),
r AS (SELECT split, min(x) AS lo, max(x) AS hi FROM v WHERE x IS NOT NULL GROUP BY split),
b AS (SELECT r.split, g.range AS bin, r.lo + g.range * ((r.hi - r.lo) / 10.0) AS blo,
             r.lo + (g.range + 1) * ((r.hi - r.lo) / 10.0) AS bhi, r.lo AS mn, r.hi AS mx FROM r, range(10) g),
a AS (SELECT v.split, CASE WHEN r.lo = r.hi THEN 0 ELSE
        (SELECT count(*) FROM b WHERE b.split = v.split AND b.bin >= 1 AND v.x >= b.blo) END AS bin
      FROM v JOIN r USING (split) WHERE v.x IS NOT NULL)
SELECT b.split, CAST(b.bin AS INTEGER) AS bin, b.blo AS lo, b.bhi AS hi,
       CAST((SELECT count(*) FROM a WHERE a.split = b.split AND a.bin = b.bin) AS BIGINT) AS n
FROM b
