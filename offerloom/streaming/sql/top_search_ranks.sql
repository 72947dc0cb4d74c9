-- The top searches without their contacts.
-- uses: top_searches
SELECT base_user_id, canonical_course_id, city, search_rank FROM top_searches
