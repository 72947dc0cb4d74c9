-- The training pairs of the wish model.
-- uses: wished_courses, user_contacts
SELECT base_user_id, wished AS canonical_course_id, CAST(1 AS DOUBLE) AS rating
FROM wished_courses JOIN user_contacts USING (base_user_id)
