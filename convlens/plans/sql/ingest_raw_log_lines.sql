-- Valid raw log lines as typed rows: trimmed, split on runs of spaces or tabs, fields named
-- by the file's first line; blank and header lines skipped; every numeric field must parse.
WITH l AS (SELECT log_file, line_no, line, regexp_replace(line, '^[ \t\r]+|[ \t\r]+$', '', 'g') AS t FROM log_lines),
h AS (SELECT log_file, arg_min(t, line_no) AS ht FROM l GROUP BY log_file),
x AS (SELECT l.log_file, l.line_no, l.line, string_split_regex(l.t, '[ \t]+') AS f, string_split_regex(h.ht, '[ \t]+') AS hf
      FROM l JOIN h USING (log_file) WHERE l.t <> ''),
y AS (SELECT *, list_filter(list_transform(range(1, len(hf) + 1), lambda i: CASE
          WHEN hf[i] IN ('item_price_level', 'item_sales_level', 'item_collected_level', 'item_pv_level', 'user_gender_id', 'user_age_level', 'user_occupation_id', 'user_star_level', 'context_page_id', 'shop_review_num_level', 'shop_star_level', 'is_trade') AND NOT (coalesce(regexp_full_match(f[i], '-?[0-9]+'), false) AND TRY_CAST(f[i] AS INTEGER) IS NOT NULL) THEN hf[i]
          WHEN hf[i] IN ('instance_id', 'item_id', 'item_brand_id', 'item_city_id', 'user_id', 'context_id', 'context_timestamp', 'shop_id') AND NOT (coalesce(regexp_full_match(f[i], '-?[0-9]+'), false) AND TRY_CAST(f[i] AS BIGINT) IS NOT NULL) THEN hf[i]
          WHEN hf[i] IN ('shop_review_positive_rate', 'shop_score_service', 'shop_score_delivery', 'shop_score_description') AND NOT coalesce(regexp_full_match(f[i], '-?[0-9]+([.][0-9]+)?'), false) THEN hf[i]
        END), lambda c: c IS NOT NULL) AS bad
      FROM x WHERE f <> hf),
z AS (SELECT *, CASE WHEN len(f) <> len(hf) THEN 'field_count' WHEN len(bad) > 0 THEN 'bad_number' END AS reason FROM y)
SELECT log_file, line_no,
       CAST(f[list_position(hf, 'instance_id')] AS BIGINT) AS instance_id,
       CAST(f[list_position(hf, 'item_id')] AS BIGINT) AS item_id,
       CAST(f[list_position(hf, 'item_category_list')] AS VARCHAR) AS item_category_list,
       CAST(f[list_position(hf, 'item_property_list')] AS VARCHAR) AS item_property_list,
       CAST(f[list_position(hf, 'item_brand_id')] AS BIGINT) AS item_brand_id,
       CAST(f[list_position(hf, 'item_city_id')] AS BIGINT) AS item_city_id,
       CAST(f[list_position(hf, 'item_price_level')] AS INTEGER) AS item_price_level,
       CAST(f[list_position(hf, 'item_sales_level')] AS INTEGER) AS item_sales_level,
       CAST(f[list_position(hf, 'item_collected_level')] AS INTEGER) AS item_collected_level,
       CAST(f[list_position(hf, 'item_pv_level')] AS INTEGER) AS item_pv_level,
       CAST(f[list_position(hf, 'user_id')] AS BIGINT) AS user_id,
       CAST(f[list_position(hf, 'user_gender_id')] AS INTEGER) AS user_gender_id,
       CAST(f[list_position(hf, 'user_age_level')] AS INTEGER) AS user_age_level,
       CAST(f[list_position(hf, 'user_occupation_id')] AS INTEGER) AS user_occupation_id,
       CAST(f[list_position(hf, 'user_star_level')] AS INTEGER) AS user_star_level,
       CAST(f[list_position(hf, 'context_id')] AS BIGINT) AS context_id,
       CAST(f[list_position(hf, 'context_timestamp')] AS BIGINT) AS context_timestamp,
       CAST(f[list_position(hf, 'context_page_id')] AS INTEGER) AS context_page_id,
       CAST(f[list_position(hf, 'predict_category_property')] AS VARCHAR) AS predict_category_property,
       CAST(f[list_position(hf, 'shop_id')] AS BIGINT) AS shop_id,
       CAST(f[list_position(hf, 'shop_review_num_level')] AS INTEGER) AS shop_review_num_level,
       CAST(f[list_position(hf, 'shop_review_positive_rate')] AS DOUBLE) AS shop_review_positive_rate,
       CAST(f[list_position(hf, 'shop_star_level')] AS INTEGER) AS shop_star_level,
       CAST(f[list_position(hf, 'shop_score_service')] AS DOUBLE) AS shop_score_service,
       CAST(f[list_position(hf, 'shop_score_delivery')] AS DOUBLE) AS shop_score_delivery,
       CAST(f[list_position(hf, 'shop_score_description')] AS DOUBLE) AS shop_score_description,
       CAST(f[list_position(hf, 'is_trade')] AS INTEGER) AS is_trade
FROM z WHERE reason IS NULL
