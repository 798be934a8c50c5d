-- Price-level profile over the labelled rows of the 4 preceding half-days with the same
-- user_age_level: mean, range, sample deviation, interpolated median, mean of the modes.
WITH /*CLEAN*/
pairs AS (SELECT t.instance_id, h.item_price_level AS v FROM targets t
          JOIN hist h ON h.user_age_level = t.user_age_level AND h.slot BETWEEN t.slot - 4 AND t.slot - 1
          WHERE h.item_price_level IS NOT NULL),
counts AS (SELECT instance_id, v, count(*) AS c FROM pairs GROUP BY instance_id, v),
modes AS (SELECT instance_id, avg(v) AS mode FROM
          (SELECT *, max(c) OVER (PARTITION BY instance_id) AS top FROM counts) WHERE c = top GROUP BY instance_id),
stats AS (SELECT instance_id, avg(v) AS a, min(v) AS lo, max(v) AS hi, stddev_samp(v) AS sd,
                 quantile_cont(v, 0.5) AS med FROM pairs GROUP BY instance_id)
SELECT t.instance_id,
       stats.a AS user_age_view_price_level_avg, CAST(stats.lo AS INTEGER) AS user_age_view_price_level_min, CAST(stats.hi AS INTEGER) AS user_age_view_price_level_max,
       stats.sd AS user_age_view_price_level_std, CAST(stats.med AS DOUBLE) AS user_age_view_price_level_median, modes.mode AS user_age_view_price_level_mode
FROM targets t LEFT JOIN stats USING (instance_id) LEFT JOIN modes USING (instance_id)
