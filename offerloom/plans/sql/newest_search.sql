-- Each user's most recent valid search.
-- uses: valid_searches
SELECT base_user_id, id, canonical_course_id, city, created_at
FROM valid_searches
QUALIFY row_number() OVER (PARTITION BY base_user_id ORDER BY created_at DESC NULLS FIRST, id DESC) = 1
