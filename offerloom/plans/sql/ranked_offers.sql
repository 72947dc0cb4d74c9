-- Active offers ranked by price within city and course.
-- uses: active_offers
SELECT DISTINCT id_offer, city, canonical_course_id, offered_price,
       rank() OVER (PARTITION BY city, canonical_course_id ORDER BY offered_price NULLS LAST) AS price_rank
FROM active_offers
