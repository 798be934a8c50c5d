-- Delivered impressions: train when 2025-09-19 00:00 < t <= 2025-09-24 00:00 UTC, val after.
SELECT log_file, line_no, instance_id,
       CASE WHEN context_timestamp > 1758672000 THEN 'val' ELSE 'train' END AS split
FROM ad_impressions WHERE context_timestamp > 1758240000
