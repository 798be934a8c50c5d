-- Clean log of every delivered file, whatever order and batching the files arrive in:
-- -1 read as null, per impression the first delivery by (log_file, line_no), and its slot.
WITH /*CLEAN*/
x AS (SELECT 1)
SELECT log_file, line_no, * EXCLUDE (log_file, line_no, slot), slot FROM clean_imp
