-- The searches of rank five or better of reachable users.
-- uses: user_contacts, ranked_searches
SELECT base_user_id, contact_id, channel, canonical_course_id, city, search_rank
FROM user_contacts JOIN ranked_searches USING (base_user_id)
WHERE search_rank <= 5
