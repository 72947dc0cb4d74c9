-- Each user's combinations of course and city, ranked with repeats counted.
-- uses: valid_searches, newest_search
SELECT DISTINCT base_user_id, s.canonical_course_id, s.city, n.id,
       rank() OVER (PARTITION BY base_user_id ORDER BY s.canonical_course_id, s.city NULLS LAST) AS search_rank
FROM valid_searches s JOIN newest_search n USING (base_user_id)
