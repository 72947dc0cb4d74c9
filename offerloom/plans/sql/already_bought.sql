-- Current recommendations of a course that their user has paid for.
-- uses: latest_runs, purchases
SELECT DISTINCT model_version, r.base_user_id, id_offer, buy AS canonical_course_id
FROM latest_runs r
JOIN offers ON offers.id = id_offer
JOIN courses ON courses.id = course_id
JOIN purchases p ON p.base_user_id = r.base_user_id AND p.buy = courses.canonical_course_id
