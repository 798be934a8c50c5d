-- Distinct (user, gender, age, occupation) of the user behind the smallest clean id.
WITH /*CLEAN*/
anchor AS (SELECT user_id FROM clean_imp WHERE instance_id = (SELECT min(instance_id) FROM clean_imp) AND user_id IS NOT NULL)
SELECT DISTINCT user_id, user_gender_id, user_age_level, user_occupation_id
FROM clean_imp WHERE user_id IN (SELECT user_id FROM anchor)
