-- Result page within 1, 4 and 8; a missing page gives false.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT instance_id, coalesce(context_page_id - 4000 <= 1, false) AS context_page_id_1,
       coalesce(context_page_id - 4000 <= 4, false) AS context_page_id_4,
       coalesce(context_page_id - 4000 <= 8, false) AS context_page_id_8
FROM targets
