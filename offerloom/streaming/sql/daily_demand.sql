-- Searches and users per UTC day and course.
-- uses: valid_searches
SELECT CAST(make_timestamp(epoch_us(created_at)) AS DATE) AS search_day, canonical_course_id,
       count(*) AS n_searches, count(DISTINCT base_user_id) AS n_users
FROM valid_searches
WHERE created_at IS NOT NULL
GROUP BY search_day, canonical_course_id
