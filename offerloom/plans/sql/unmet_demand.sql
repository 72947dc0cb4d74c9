-- Searched cities and courses without an active offer.
-- uses: valid_searches, cheapest_offers, user_contacts
SELECT city, canonical_course_id, count(*) AS n_searches, count(DISTINCT base_user_id) AS n_users,
       count(DISTINCT base_user_id) FILTER (channel IS NOT NULL) AS n_reachable
FROM valid_searches
ANTI JOIN cheapest_offers USING (city, canonical_course_id)
LEFT JOIN user_contacts USING (base_user_id)
WHERE city IN (SELECT name FROM cities)
GROUP BY city, canonical_course_id
