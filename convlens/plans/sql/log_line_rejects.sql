-- Raw log lines that fail: a field count unlike the header's, else the first numeric field
-- from the left that does not parse.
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
SELECT log_file, line_no, reason, CASE WHEN reason = 'bad_number' THEN bad[1] END AS "column", line
FROM z WHERE reason IS NOT NULL
