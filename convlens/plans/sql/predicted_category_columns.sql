-- Categories of the first three predicted entries of every delivered row, padded.
SELECT log_file, line_no, instance_id,
  coalesce(split_part(string_split(predict_category_property, ';')[1], ':', 1), ' ') AS predict_category_0,
  coalesce(split_part(string_split(predict_category_property, ';')[2], ':', 1), ' ') AS predict_category_1,
  coalesce(split_part(string_split(predict_category_property, ';')[3], ':', 1), ' ') AS predict_category_2
FROM (SELECT log_file, line_no, instance_id, predict_category_property FROM ad_impressions
      UNION ALL SELECT log_file, line_no, instance_id, predict_category_property FROM ad_requests)
