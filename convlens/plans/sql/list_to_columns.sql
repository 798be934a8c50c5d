-- First three categories and properties of every delivered row, padded with a space.
SELECT log_file, line_no, instance_id,
  coalesce(string_split(item_category_list, ';')[1], ' ') AS category_0,
  coalesce(string_split(item_category_list, ';')[2], ' ') AS category_1,
  coalesce(string_split(item_category_list, ';')[3], ' ') AS category_2,
  coalesce(string_split(item_property_list, ';')[1], ' ') AS property_0,
  coalesce(string_split(item_property_list, ';')[2], ' ') AS property_1,
  coalesce(string_split(item_property_list, ';')[3], ' ') AS property_2
FROM (SELECT log_file, line_no, instance_id, item_category_list, item_property_list FROM ad_impressions
      UNION ALL SELECT log_file, line_no, instance_id, item_category_list, item_property_list FROM ad_requests)
