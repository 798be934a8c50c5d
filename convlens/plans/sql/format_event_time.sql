-- UTC time text of every delivered row.
SELECT log_file, line_no, instance_id, strftime(make_timestamp(context_timestamp * 1000000), '%Y-%m-%d %H:%M:%S') AS time
FROM (SELECT log_file, line_no, instance_id, context_timestamp FROM ad_impressions
      UNION ALL SELECT log_file, line_no, instance_id, context_timestamp FROM ad_requests)
