-- The wish pairs with users and courses numbered in order of first appearance.
-- uses: wish_interactions
SELECT base_user_id, canonical_course_id,
       dense_rank() OVER (ORDER BY base_user_id) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY first_user, canonical_course_id) - 1 AS course_idx,
       rating
FROM (SELECT *, min(base_user_id) OVER (PARTITION BY canonical_course_id) AS first_user FROM wish_interactions)
