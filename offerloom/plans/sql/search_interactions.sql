-- The training pairs of the search models.
-- uses: top_searches
SELECT DISTINCT base_user_id, canonical_course_id, CAST(1 AS DOUBLE) AS rating FROM top_searches
