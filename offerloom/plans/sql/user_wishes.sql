-- The wishes of reachable users, repeats included.
-- uses: user_contacts
SELECT base_user_id, contact_id, channel, canonical_course_id, university_id, cities.name AS city
FROM wishes
JOIN users USING (global_user_id)
JOIN user_contacts USING (base_user_id)
LEFT JOIN cities ON cities.id = city_id
WHERE canonical_course_id IS NOT NULL
