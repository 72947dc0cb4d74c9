-- The distinct courses that each user wished, reachable or not.
SELECT DISTINCT base_user_id, canonical_course_id AS wished
FROM wishes JOIN users USING (global_user_id)
WHERE base_user_id IS NOT NULL AND canonical_course_id IS NOT NULL
