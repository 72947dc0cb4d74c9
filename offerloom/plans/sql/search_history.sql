-- Each user's searched courses with their newest search id; anonymous searches count as one user.
SELECT DISTINCT base_user_id, canonical_course_id AS searched, first(id) OVER newest_first AS id
FROM interests
WHERE course_level IS NOT NULL AND canonical_course_id IN (SELECT id FROM canonical_courses)
WINDOW newest_first AS (PARTITION BY base_user_id ORDER BY created_at DESC NULLS FIRST, id DESC)
