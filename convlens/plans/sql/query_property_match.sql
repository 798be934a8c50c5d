-- Distinct item properties found among the properties of entries whose category is in the
-- item's path, and that over the number of those properties.
WITH /*CLEAN*/
e AS (SELECT instance_id, string_split(item_category_list, ';') AS c,
             string_split(item_property_list, ';') AS p,
             unnest(string_split(predict_category_property, ';')) AS entry FROM targets WHERE item_property_list IS NOT NULL),
m AS (SELECT instance_id, p, entry, strpos(entry, ':') > 0 AS has_colon,
             string_split(substr(entry, strpos(entry, ':') + 1), ',') AS props
      FROM e WHERE list_contains(c, split_part(entry, ':', 1))),
agg AS (SELECT instance_id, bool_and(has_colon) AS ok, flatten(list(props)) AS l, first(p) AS p FROM m GROUP BY instance_id)
SELECT t.instance_id,
       CAST(CASE WHEN agg.instance_id IS NULL THEN 0 WHEN agg.ok THEN len(list_intersect(list_distinct(agg.l), agg.p)) END AS INTEGER) AS prop_match_num,
       CASE WHEN agg.ok THEN len(list_intersect(list_distinct(agg.l), agg.p)) / len(agg.l) END AS prop_match_rate
FROM targets t LEFT JOIN agg USING (instance_id)
