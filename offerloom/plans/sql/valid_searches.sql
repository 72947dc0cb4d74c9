-- Searches that name a user, a level and a listed course.
SELECT *
FROM interests
WHERE base_user_id IS NOT NULL
  AND course_level IS NOT NULL
  AND canonical_course_id IN (SELECT id FROM canonical_courses)
