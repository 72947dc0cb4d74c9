-- The courses that the baseline proposes to each reachable user.
-- uses: first_search, top_copurchased
SELECT base_user_id, contact_id, channel, city, canonical_course_id AS searched, buy, mean_rank
FROM first_search LEFT JOIN top_copurchased t ON t.searched = canonical_course_id
