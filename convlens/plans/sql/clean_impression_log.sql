-- Labelled log with -1 read as null, the first delivery by (log_file, line_no) of each
-- impression, and its half-day slot.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT log_file, line_no, * EXCLUDE (log_file, line_no, slot), slot FROM clean_imp
