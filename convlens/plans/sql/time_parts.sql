-- UTC hour and day of month.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, CAST(hour AS INTEGER) AS context_time,
       CAST(dayofmonth(make_timestamp(CAST(context_timestamp AS BIGINT) * 1000000)) AS INTEGER) AS context_day
FROM targets
