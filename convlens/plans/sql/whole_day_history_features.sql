WITH /*CLEAN*/
reach AS (SELECT DISTINCT context_timestamp // 86400 AS day, hours FROM targets, (VALUES (48), (36)) v(hours)),
item_stats AS (SELECT r.day, r.hours, h.item_id AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
item_brand_stats AS (SELECT r.day, r.hours, h.item_brand_id AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
item_cate_stats AS (SELECT r.day, r.hours, h.item_second_cate AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
shop_stats AS (SELECT r.day, r.hours, h.shop_id AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
user_gender_stats AS (SELECT r.day, r.hours, h.user_gender_id AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
user_occupation_stats AS (SELECT r.day, r.hours, h.user_occupation_id AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
user_age_stats AS (SELECT r.day, r.hours, h.user_age_level AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL),
time_stats AS (SELECT r.day, r.hours, h.hour AS k, sum(h.is_trade) AS t, count(*) - sum(h.is_trade) AS n FROM reach r JOIN hist h ON h.context_timestamp >= r.day * 86400 - r.hours * 3600 AND h.context_timestamp < r.day * 86400 GROUP BY ALL)
SELECT x.instance_id, CAST(r.hours AS INTEGER) AS history_hours,
  CAST(item_stats.t AS BIGINT) AS item_trade_num, CAST(item_stats.n AS BIGINT) AS item_not_trade_num, CAST(item_stats.t + item_stats.n AS BIGINT) AS item_view_num,
  coalesce(item_stats.t / (1.0 + item_stats.t + item_stats.n), 0.0) AS item_trade_rate,
  CAST(item_brand_stats.t AS BIGINT) AS item_brand_trade_num, CAST(item_brand_stats.n AS BIGINT) AS item_brand_not_trade_num, CAST(item_brand_stats.t + item_brand_stats.n AS BIGINT) AS item_brand_view_num,
  coalesce(item_brand_stats.t / (1.0 + item_brand_stats.t + item_brand_stats.n), 0.0) AS item_brand_trade_rate,
  CAST(item_cate_stats.t AS BIGINT) AS item_cate_trade_num, CAST(item_cate_stats.n AS BIGINT) AS item_cate_not_trade_num, CAST(item_cate_stats.t + item_cate_stats.n AS BIGINT) AS item_cate_view_num,
  coalesce(item_cate_stats.t / (1.0 + item_cate_stats.t + item_cate_stats.n), 0.0) AS item_cate_trade_rate,
  CAST(shop_stats.t AS BIGINT) AS shop_trade_num, CAST(shop_stats.n AS BIGINT) AS shop_not_trade_num, CAST(shop_stats.t + shop_stats.n AS BIGINT) AS shop_view_num,
  coalesce(shop_stats.t / (1.0 + shop_stats.t + shop_stats.n), 0.0) AS shop_trade_rate,
  CAST(user_gender_stats.t AS BIGINT) AS user_gender_trade_num, CAST(user_gender_stats.n AS BIGINT) AS user_gender_not_trade_num, CAST(user_gender_stats.t + user_gender_stats.n AS BIGINT) AS user_gender_view_num,
  coalesce(user_gender_stats.t / (1.0 + user_gender_stats.t + user_gender_stats.n), 0.0) AS user_gender_trade_rate,
  CAST(user_occupation_stats.t AS BIGINT) AS user_occupation_trade_num, CAST(user_occupation_stats.n AS BIGINT) AS user_occupation_not_trade_num, CAST(user_occupation_stats.t + user_occupation_stats.n AS BIGINT) AS user_occupation_view_num,
  coalesce(user_occupation_stats.t / (1.0 + user_occupation_stats.t + user_occupation_stats.n), 0.0) AS user_occupation_trade_rate,
  CAST(user_age_stats.t AS BIGINT) AS user_age_trade_num, CAST(user_age_stats.n AS BIGINT) AS user_age_not_trade_num, CAST(user_age_stats.t + user_age_stats.n AS BIGINT) AS user_age_view_num,
  coalesce(user_age_stats.t / (1.0 + user_age_stats.t + user_age_stats.n), 0.0) AS user_age_trade_rate,
  CAST(time_stats.t AS BIGINT) AS time_trade_num, CAST(time_stats.n AS BIGINT) AS time_not_trade_num, CAST(time_stats.t + time_stats.n AS BIGINT) AS time_view_num,
  coalesce(time_stats.t / (1.0 + time_stats.t + time_stats.n), 0.0) AS time_trade_rate
FROM targets x
JOIN reach r ON r.day = x.context_timestamp // 86400
LEFT JOIN item_stats ON item_stats.day = r.day AND item_stats.hours = r.hours AND item_stats.k = x.item_id
LEFT JOIN item_brand_stats ON item_brand_stats.day = r.day AND item_brand_stats.hours = r.hours AND item_brand_stats.k = x.item_brand_id
LEFT JOIN item_cate_stats ON item_cate_stats.day = r.day AND item_cate_stats.hours = r.hours AND item_cate_stats.k = x.item_second_cate
LEFT JOIN shop_stats ON shop_stats.day = r.day AND shop_stats.hours = r.hours AND shop_stats.k = x.shop_id
LEFT JOIN user_gender_stats ON user_gender_stats.day = r.day AND user_gender_stats.hours = r.hours AND user_gender_stats.k = x.user_gender_id
LEFT JOIN user_occupation_stats ON user_occupation_stats.day = r.day AND user_occupation_stats.hours = r.hours AND user_occupation_stats.k = x.user_occupation_id
LEFT JOIN user_age_stats ON user_age_stats.day = r.day AND user_age_stats.hours = r.hours AND user_age_stats.k = x.user_age_level
LEFT JOIN time_stats ON time_stats.day = r.day AND time_stats.hours = r.hours AND time_stats.k = x.hour
