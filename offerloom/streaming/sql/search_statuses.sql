-- Every search with whether it is valid, or why not.
SELECT *,
       CASE WHEN base_user_id IS NULL THEN 'no_user'
            WHEN canonical_course_id IS NULL THEN 'no_course'
            WHEN canonical_course_id NOT IN (SELECT id FROM canonical_courses) THEN 'unknown_course'
            WHEN course_level IS NULL THEN 'no_level'
            ELSE 'valid' END AS status
FROM interests
